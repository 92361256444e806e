SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       count(job_id) OVER (PARTITION BY job_run_id, task_run_id) AS match_count,
       upstream_result_state, capture_status, capture_error_code, staging_cleanup_status,
       if(job_id IS NULL, NULL, archive_path IS NOT NULL) AS archive_path_recorded,
       archive_sha256, archive_bytes, file_count, invocation_id, parser_version
FROM (SELECT DISTINCT job_run_id, task_run_id FROM review_keys
      WHERE job_run_id IS NOT NULL AND task_run_id IS NOT NULL)
LEFT JOIN capture_registry USING (job_run_id, task_run_id)
