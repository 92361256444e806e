-- uses: node_health
SELECT workspace_id, job_id, unique_id,
       count(DISTINCT job_run_id) FILTER (status <> 'skipped') AS executed_runs,
       count(DISTINCT job_run_id) FILTER (failed) AS failed_runs,
       count(DISTINCT job_run_id) FILTER (failed AND succeeded_later) AS recovered_runs,
       recovered_runs / executed_runs AS flaky_rate
FROM (SELECT *, status IN ('error', 'fail', 'runtime error') AS failed,
             EXISTS (SELECT 1 FROM node_health AS b
                     WHERE b.workspace_id = a.workspace_id AND b.job_id = a.job_id
                       AND b.job_run_id = a.job_run_id AND b.unique_id = a.unique_id
                       AND b.status IN ('success', 'pass', 'no-op')
                       AND (b.repair_count, b.execution_count) > (a.repair_count, a.execution_count))
                 AS succeeded_later
      FROM node_health AS a)
GROUP BY 1, 2, 3
HAVING recovered_runs > 0
