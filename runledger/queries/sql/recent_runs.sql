-- uses: run_health
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       upstream_result_state, capture_status, staging_cleanup_status, invocation_status,
       failed_nodes, warning_nodes, elapsed_seconds, captured_at
FROM run_health
ORDER BY captured_at DESC, 1, 2, 3, 4, 5, 6
LIMIT 100
