SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       count(*) AS registry_rows, min(COLUMNS('^capture_')),
       if(count(*) > 1, 'DUPLICATE_REGISTRY_KEY', NULL) AS audit_code
FROM capture_registry
GROUP BY ALL
