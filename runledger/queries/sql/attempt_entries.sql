SELECT *, regexp_extract(path,
           '^(/Volumes/ops/audit/staging/workspace_id=[0-9]+/job_id=[0-9]+/job_run_id=[0-9]+'
           || '/repair_count=[0-9]+/task_run_id=[0-9]+/execution_count=[0-9]+)(/|$)', 1)
           AS staging_path
FROM staged_files
WHERE staging_path <> ''
