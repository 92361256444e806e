-- uses: finished_tasks
SELECT workspace_id, job_id, job_run_id, task_run_id, start_time, attempt_number,
       upstream_result_state, if(attempt_number < 0, 'RUN_IDENTIFIER_INVALID', NULL) AS error_code
FROM finished_tasks
WHERE is_listed
