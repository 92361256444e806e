-- uses: run_health
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       upstream_result_state,
       capture_status, capture_error_code, staging_cleanup_status, staging_cleanup_error_code,
       captured_at
FROM run_health
WHERE NOT (capture_status = 'COMPLETE' AND staging_cleanup_status = 'DELETED')
