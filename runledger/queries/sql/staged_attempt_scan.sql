-- uses: attempt_entries
SELECT * EXCLUDE (is_no_folder),
       CASE WHEN is_no_folder THEN 'STAGING_DIRECTORY_TYPE_INVALID'
            WHEN list_count([workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count]) < 6
                THEN 'RUN_IDENTIFIER_INVALID'
            WHEN count(*) OVER same_key > 1 THEN 'DUPLICATE_ATTEMPT_STAGING' END AS error_code
FROM (SELECT staging_path,
             nullif(try_cast(regexp_extract(staging_path, '/workspace_id=([0-9]+)', 1) AS BIGINT), 0)
                 AS workspace_id,
             nullif(try_cast(regexp_extract(staging_path, '/job_id=([0-9]+)', 1) AS BIGINT), 0)
                 AS job_id,
             nullif(try_cast(regexp_extract(staging_path, '/job_run_id=([0-9]+)', 1) AS BIGINT), 0)
                 AS job_run_id,
             try_cast(regexp_extract(staging_path, '/repair_count=([0-9]+)', 1) AS INT)
                 AS repair_count,
             nullif(try_cast(regexp_extract(staging_path, '/task_run_id=([0-9]+)', 1) AS BIGINT), 0)
                 AS task_run_id,
             try_cast(regexp_extract(staging_path, '/execution_count=([0-9]+)', 1) AS INT)
                 AS execution_count,
             count(*) AS entries,
             bool_or(path = staging_path AND entry_type <> 'directory') AS is_no_folder
      FROM attempt_entries
      GROUP BY staging_path)
WINDOW same_key AS (
    PARTITION BY workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count)
