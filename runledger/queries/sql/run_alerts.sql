-- uses: job_run_health
SELECT workspace_id, job_id, run_id, 'FAILURE' AS alert, started_at, active_seconds, result_state
FROM job_run_health
WHERE result_state NOT IN ('SUCCEEDED', 'SKIPPED')
UNION ALL
SELECT workspace_id, job_id, run_id, 'DURATION', started_at, active_seconds, result_state
FROM job_run_health JOIN monitored_jobs USING (workspace_id, job_id)
WHERE active_seconds > duration_warning_seconds AND result_state IS DISTINCT FROM 'SKIPPED'
