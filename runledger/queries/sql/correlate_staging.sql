-- uses: staged_attempt_scan, known_task_runs, run_history_scan
SELECT staging_path, workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       CASE WHEN listed_runs.task_key IS NULL THEN 'UNLISTED'
            WHEN folder.error_code IS NOT NULL THEN folder.error_code
            WHEN in_tasks IS NULL THEN 'STAGING_TASK_RUN_UNCORRELATED'
            ELSE 'CORRELATED' END AS verdict,
       if(verdict = 'CORRELATED', coalesce(upstream_result_state, 'unknown'), NULL)
           AS upstream_result_state
FROM staged_attempt_scan AS folder
LEFT JOIN listed_runs USING (workspace_id, job_id, job_run_id)
LEFT JOIN known_task_runs USING (workspace_id, job_id, job_run_id, task_run_id)
LEFT JOIN run_history_scan USING (workspace_id, job_id, job_run_id, task_run_id)
