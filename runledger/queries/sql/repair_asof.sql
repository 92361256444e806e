-- uses: run_history_scan, repair_entries
SELECT workspace_id, job_id, job_run_id,
       coalesce((SELECT max(repair)
                 FROM repair_entries JOIN run_history_scan AS anchor USING (job_run_id, task_run_id)
                 WHERE anchor.job_run_id = task.job_run_id
                   AND anchor.attempt_number BETWEEN 0 AND task.attempt_number), 0)::INT
           AS repair_count,
       task_run_id, attempt_number + 1 AS execution_count
FROM run_history_scan AS task
WHERE attempt_number >= 0
