-- uses: staged_attempt_scan
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       if(fault IS NULL, octet_length(manifest), NULL) AS manifest_bytes,
       if(fault IS NULL, sha256(manifest), NULL) AS manifest_sha256,
       if(fault IS NULL, octet_length(results), NULL) AS results_bytes,
       if(fault IS NULL, sha256(results), NULL) AS results_sha256,
       'STAGED_ARTIFACT_' || fault AS error_code
FROM (SELECT folder.*, m.content AS manifest, r.content AS results,
             CASE WHEN t.entry_type <> 'directory' OR m.entry_type <> 'file' THEN 'TYPE_INVALID'
                  WHEN m.length > 104857600 THEN 'SIZE_INVALID'
                  WHEN m.path IS NOT NULL AND m.content IS NULL THEN 'READ_ERROR'
                  WHEN m.length <> octet_length(m.content) THEN 'CHANGED_DURING_READ'
                  WHEN r.entry_type <> 'file' THEN 'TYPE_INVALID'
                  WHEN r.length > 104857600 THEN 'SIZE_INVALID'
                  WHEN r.path IS NOT NULL AND r.content IS NULL THEN 'READ_ERROR'
                  WHEN r.length <> octet_length(r.content) THEN 'CHANGED_DURING_READ'
                  WHEN m.length + r.length > 104857600 THEN 'SIZE_INVALID'
                  WHEN m.path IS NULL AND r.path IS NULL THEN 'NOT_PRODUCED' END AS fault
      FROM staged_attempt_scan AS folder
      LEFT JOIN staged_files AS t ON t.path = staging_path || '/target'
      LEFT JOIN staged_files AS m ON m.path = staging_path || '/target/manifest.json'
      LEFT JOIN staged_files AS r ON r.path = staging_path || '/target/run_results.json'
      WHERE folder.error_code IS NULL)
