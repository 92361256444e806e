SELECT slices.* EXCLUDE (task_key, is_task)
FROM (SELECT try_cast(regexp_extract(COLUMNS('_id$'), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT),
             period_start_time, period_end_time, result_state, termination_code, task_key, is_task
      FROM (SELECT * RENAME (run_id AS task_run_id), true AS is_task FROM task_timeline
            UNION ALL BY NAME
            SELECT * RENAME (run_id AS job_run_id), false AS is_task FROM job_timeline)) AS slices
JOIN monitored_jobs AS jobs USING (workspace_id, job_id)
WHERE period_start_time >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND job_run_id IS NOT NULL
  AND (NOT is_task OR task_run_id IS NOT NULL AND slices.task_key = jobs.task_key)
