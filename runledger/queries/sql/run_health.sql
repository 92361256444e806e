SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, task_key,
       upstream_result_state, capture_status, capture_error_code, captured_at, COLUMNS('^staging_'),
       archive_sha256, facts.invocation_id, generated_at, facts.dbt_version, facts.adapter_type,
       command, invocation_status, elapsed_seconds, COLUMNS('_nodes$')
FROM capture_registry
LEFT JOIN invocations AS facts USING (
    workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id)
