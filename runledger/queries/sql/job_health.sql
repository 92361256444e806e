-- uses: job_run_health, task_run_health, run_health
SELECT j.* RENAME (run_id AS job_run_id), t.task_run_id AS native_task_run_id,
       t.result_state AS task_result_state, t.termination_code AS task_termination_code,
       t.termination_type AS task_termination_type, repair_count, e.task_run_id, execution_count,
       capture_status, capture_error_code, staging_cleanup_status, staging_cleanup_error_code,
       invocation_id, invocation_status, elapsed_seconds AS dbt_elapsed_seconds, COLUMNS('_nodes$'),
       coalesce(capture_status, if(j.result_state IS NULL, 'PENDING', 'MISSING')) AS evidence_status
FROM job_run_health AS j
LEFT JOIN task_run_health AS t
       ON t.workspace_id = j.workspace_id AND t.job_id = j.job_id AND t.job_run_id = j.run_id
LEFT JOIN run_health AS e
       ON e.workspace_id = j.workspace_id AND e.job_id = j.job_id AND e.job_run_id = j.run_id
      AND e.task_run_id = t.task_run_id
