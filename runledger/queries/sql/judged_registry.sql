-- uses: reconciled_invocations
SELECT capture_registry.*,
       capture_status = 'NOT_PRODUCED'
           OR archive_sha256 IS NOT NULL AND capture_status = 'QUARANTINED'
           OR archive_sha256 IS NOT NULL AND capture_status = 'COMPLETE' AND total_nodes IS NOT NULL
           AS is_terminal,
       lookback_days IS NOT NULL AS is_monitored,
       printf('/Volumes/ops/audit/staging/workspace_id=%d/job_id=%d/job_run_id=%d'
              || '/repair_count=%d/task_run_id=%d/execution_count=%d',
              workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count)
           AS staging_path
FROM capture_registry
LEFT JOIN reconciled_invocations USING (
    workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id)
LEFT JOIN monitored_jobs USING (workspace_id, job_id)
