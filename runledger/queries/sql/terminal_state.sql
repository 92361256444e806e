-- uses: judged_registry
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, task_key,
       upstream_result_state, capture_status, captured_at, staging_cleanup_status, is_terminal
FROM judged_registry
WHERE is_monitored
