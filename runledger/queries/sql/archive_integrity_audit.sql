SELECT path, actual_sha256, actual_bytes,
       CASE WHEN NOT regexp_full_match(path,
                    '/Volumes/ops/audit/evidence/(raw|quarantine)/workspace_id=[0-9]+/job_id=[0-9]+'
                    || '/job_run_id=[0-9]+/repair_count=[0-9]+/task_run_id=[0-9]+'
                    || '/execution_count=[0-9]+/sha256=[0-9a-f]{64}/dbt-output\.tar\.gz')
                THEN 'ADDRESS_INVALID'
            WHEN actual_bytes > 104857600 THEN 'SIZE_INVALID'
            WHEN NOT contains(path, '/sha256=' || actual_sha256) THEN 'CONTENT_CHANGED'
            WHEN count(archive_path) = 0 THEN 'UNREGISTERED'
            WHEN bool_or(archive_sha256 IS DISTINCT FROM actual_sha256
                         OR archive_bytes IS DISTINCT FROM actual_bytes) THEN 'REGISTRY_MISMATCH'
            WHEN bool_or((capture_status = 'QUARANTINED') = contains(path, '/raw/')) THEN 'MISFILED'
            ELSE 'INTACT' END AS verdict
FROM (SELECT path, sha256(content) AS actual_sha256, octet_length(content) AS actual_bytes
      FROM evidence_archives)
LEFT JOIN capture_registry ON archive_path = path
GROUP BY 1, 2, 3
