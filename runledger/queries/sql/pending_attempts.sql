-- uses: correlate_staging, terminal_state
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       if(count(captured_at) = 0, 'UNSEEN', 'RETRY') AS work_kind, start_time,
       max(captured_at) AS last_attempted_at, correlate_staging.upstream_result_state
FROM correlate_staging
JOIN listed_runs USING (workspace_id, job_id, job_run_id)
LEFT JOIN terminal_state USING (
    workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count)
WHERE verdict = 'CORRELATED'
GROUP BY ALL
HAVING bool_or(is_terminal) IS NOT TRUE
