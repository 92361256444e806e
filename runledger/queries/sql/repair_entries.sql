-- uses: listed_runs
SELECT workspace_id, job_id, job_run_id, unnest(entry.task_run_ids) AS task_run_id, repair
FROM (SELECT *, unnest(repair_history) AS entry, generate_subscripts(repair_history, 1) - 1 AS repair
      FROM listed_runs)
