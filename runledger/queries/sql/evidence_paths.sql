-- uses: judged_registry
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, staging_path,
       if(error_code IS NULL,
          replace(staging_path, '/staging/',
                  if(capture_status = 'QUARANTINED', '/evidence/quarantine/', '/evidence/raw/'))
          || '/sha256=' || archive_sha256 || '/dbt-output.tar.gz', NULL) AS archive_address,
       (archive_address = archive_path) IS TRUE AS matches_registry, error_code
FROM (SELECT *, CASE WHEN least(workspace_id, job_id, job_run_id, task_run_id) <= 0
                       OR repair_count < 0 OR execution_count < 0 THEN 'RUN_IDENTIFIER_INVALID'
                     WHEN regexp_full_match(archive_sha256, '[0-9a-f]{64}') IS NOT TRUE
                         THEN 'ARCHIVE_HASH_INVALID' END AS error_code
      FROM judged_registry)
WHERE archive_path IS NOT NULL OR archive_sha256 IS NOT NULL
