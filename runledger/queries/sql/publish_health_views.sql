-- uses: job_health, node_health
SELECT timelines_readable, view_name, timelines_readable OR is_guaranteed AS published,
       if(published, size, NULL) AS row_count,
       if(published, NULL, 'SYSTEM_LAKEFLOW_VIEW_UNAVAILABLE') AS warning_code
FROM (SELECT unnest([false, true]) AS timelines_readable, *
      FROM (SELECT 'run_health' AS view_name, true AS is_guaranteed, count(*) AS size FROM run_health
            UNION ALL SELECT 'node_health', true, count(*) FROM node_health
            UNION ALL SELECT 'job_run_health', false, count(*) FROM job_run_health
            UNION ALL SELECT 'task_run_health', false, count(*) FROM task_run_health
            UNION ALL SELECT 'job_health', false, count(*) FROM job_health))
