-- uses: judged_registry
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, capture_status,
       staging_path,
       if(staging_cleanup_status = 'PENDING', NULL, 'STAGING_CLEANUP_STATE_INVALID') AS error_code
FROM judged_registry
WHERE is_monitored
  AND (is_terminal AND staging_cleanup_status = 'PENDING'
       OR staging_cleanup_status NOT IN ('PENDING', 'DELETED'))
