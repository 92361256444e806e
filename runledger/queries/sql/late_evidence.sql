-- uses: task_run_health
SELECT workspace_id, job_id, job_run_id, task_run_id, ended_at, min(captured_at) AS first_captured_at,
       if(count(captured_at) = 0, 'MISSING', 'LATE') AS verdict
FROM task_run_health
LEFT JOIN capture_registry USING (workspace_id, job_id, job_run_id, task_run_id)
WHERE result_state IS NOT NULL
GROUP BY ALL
HAVING coalesce(min(captured_at), TIMESTAMPTZ '2026-03-01 00:00:00+00') > ended_at + INTERVAL 30 MINUTES
