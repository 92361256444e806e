WITH levels (folder_level, below_run, next_label) AS (VALUES
    ('RUN', '', 'repair_count'),
    ('REPAIR', '/repair_count=[0-9]+', 'task_run_id'),
    ('TASK', '/repair_count=[0-9]+/task_run_id=[0-9]+', 'execution_count')),
located AS (
    SELECT *, regexp_extract(path,
        '^(/Volumes/ops/audit/staging/workspace_id=[0-9]+/job_id=[0-9]+/job_run_id=[0-9]+'
            || below_run || ')(/|$)', 1) AS folder_path
    FROM staged_files, levels),
named AS (
    SELECT *,
        if(path = folder_path, NULL, split_part(substr(path, length(folder_path) + 2), '/', 1))
            AS child,
        regexp_full_match(child, next_label || '=[0-9]+') AS is_expected
    FROM located WHERE folder_path <> '')
SELECT folder_path, folder_level, count(DISTINCT child) AS entries,
    count(DISTINCT child) FILTER (NOT is_expected) AS ignored_entries,
    coalesce(sum(length) FILTER (entry_type = 'file' AND child IS NOT NULL), 0)::BIGINT
        AS total_bytes,
    CASE WHEN bool_or(entry_type <> 'directory'
                AND (child IS NULL OR is_expected AND path = folder_path || '/' || child))
            THEN 'STAGING_DIRECTORY_TYPE_INVALID'
        WHEN entries > 10000 THEN 'STAGING_DIRECTORY_LIMIT_EXCEEDED' END AS error_code
FROM named GROUP BY folder_path, folder_level
