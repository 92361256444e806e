-- uses: finished_tasks
SELECT workspace_id, job_id, job_run_id, task_run_id, start_time, task
FROM finished_tasks
WHERE is_listed
