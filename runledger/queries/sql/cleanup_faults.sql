-- uses: attempt_entries
SELECT staging_path,
       CASE WHEN bool_or(entry_type NOT IN ('file', 'directory')
                         OR path = staging_path AND entry_type = 'file')
                THEN 'STAGING_CLEANUP_TYPE_INVALID'
            WHEN max(len(split(path, '/')) - len(split(staging_path, '/'))
                     - (entry_type = 'file')::INT) > 16
                THEN 'STAGING_CLEANUP_DEPTH_EXCEEDED'
            WHEN count(*) > 10000 THEN 'STAGING_CLEANUP_ENTRY_LIMIT_EXCEEDED' END AS fault
FROM attempt_entries
GROUP BY staging_path
