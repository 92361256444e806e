-- uses: repair_asof, instrumented_tasks, staged_attempt_scan, terminal_state
SELECT repair_asof.*, task_key, start_time, upstream_result_state
FROM repair_asof
JOIN instrumented_tasks USING (workspace_id, job_id, job_run_id, task_run_id)
JOIN run_history_scan USING (workspace_id, job_id, job_run_id, task_run_id)
JOIN monitored_jobs USING (workspace_id, job_id)
ANTI JOIN staged_attempt_scan USING (workspace_id, job_id, job_run_id, task_run_id)
ANTI JOIN (FROM terminal_state WHERE is_terminal) USING (workspace_id, job_id, job_run_id, task_run_id)
WHERE is_instrumented
