-- uses: run_health
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       generated_at, captured_at, dbt_version, adapter_type, command,
       upstream_result_state, capture_status, staging_cleanup_status, invocation_status,
       elapsed_seconds, COLUMNS('_nodes$')
FROM run_health
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, job_id
    ORDER BY generated_at DESC NULLS LAST,
             (captured_at, job_run_id, repair_count, task_run_id, execution_count) DESC) = 1
