-- uses: archive_integrity_audit
WITH objects AS (
    SELECT workspace_id, job_id, audit.*
    FROM archive_integrity_audit audit JOIN monitored_jobs
        ON regexp_extract(path, '^/Volumes/ops/audit/evidence/(raw|quarantine)/([^/]+/[^/]+)/', 2)
           = format('workspace_id={}/job_id={}', workspace_id, job_id)),
judged AS (
    SELECT objects.workspace_id, objects.job_id, path, actual_bytes,
           bool_and(verdict NOT IN ('ADDRESS_INVALID', 'SIZE_INVALID', 'CONTENT_CHANGED')
                    AND archive_sha256 IS NOT DISTINCT FROM actual_sha256
                    AND archive_bytes IS NOT DISTINCT FROM actual_bytes
                    AND (capture_status = 'QUARANTINED') <> contains(path, '/raw/')) AS is_intact
    FROM objects LEFT JOIN capture_registry own
        ON own.workspace_id = objects.workspace_id AND own.job_id = objects.job_id
       AND archive_path = path
    GROUP BY ALL)
SELECT workspace_id, job_id, coalesce(COLUMNS('_rows|archive|unresolved'), 0)::BIGINT AS "\0"
FROM (SELECT workspace_id, job_id, registry_rows, invocation_rows, node_rows, archives,
             archive_bytes, intact_archives, absent_archives, unresolved
      FROM monitored_jobs
      NATURAL LEFT JOIN (
          SELECT own.workspace_id, own.job_id, count(*) AS registry_rows,
                 count(DISTINCT archive_path) FILTER (path IS NULL) AS absent_archives,
                 count(*) FILTER (capture_status IN ('RETRYABLE_ERROR', 'UPLOAD_FAILED')
                                  OR staging_cleanup_status = 'PENDING') AS unresolved
          FROM capture_registry own LEFT JOIN objects
              ON own.workspace_id = objects.workspace_id AND own.job_id = objects.job_id
             AND archive_path = path
          GROUP BY ALL)
      NATURAL LEFT JOIN (
          SELECT workspace_id, job_id, count(*) AS invocation_rows FROM invocations GROUP BY ALL)
      NATURAL LEFT JOIN (
          SELECT workspace_id, job_id, count(*) AS node_rows FROM node_results GROUP BY ALL)
      NATURAL LEFT JOIN (
          SELECT workspace_id, job_id, count(*) AS archives, sum(actual_bytes) AS archive_bytes,
                 count(*) FILTER (is_intact) AS intact_archives
          FROM judged GROUP BY ALL))
