-- uses: judged_registry, cleanup_faults
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, capture_status,
       if(due AND fault IS NULL, 'DELETED', staging_cleanup_status) AS staging_cleanup_status,
       if(due, fault, staging_cleanup_error_code) AS staging_cleanup_error_code,
       if(due, clock, staging_cleanup_updated_at) AS staging_cleanup_updated_at,
       if(due AND fault IS NULL, clock, staging_deleted_at) AS staging_deleted_at
FROM (SELECT *, is_monitored AND is_terminal AND staging_cleanup_status = 'PENDING' AS due,
             TIMESTAMPTZ '2026-03-01 00:00:00+00' AS clock
      FROM judged_registry)
LEFT JOIN cleanup_faults USING (staging_path)
