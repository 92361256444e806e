SELECT workspace_id, job_id, time_bucket(INTERVAL 15 MINUTES, ingested_at, 'UTC') AS window_start,
       count(*) AS node_rows,
       count(*) FILTER (status IN ('success', 'pass', 'no-op')) AS success_nodes,
       count(*) FILTER (status IN ('warn', 'partial success')) AS warning_nodes,
       count(*) FILTER (status IN ('error', 'fail', 'runtime error')) AS failed_nodes,
       count(*) FILTER (status = 'skipped') AS skipped_nodes,
       sum(execution_seconds) AS execution_seconds
FROM (SELECT DISTINCT * FROM node_results)
GROUP BY ALL
