SELECT workspace_id, job_id, run_id AS job_run_id, task_key, start_time, tasks, repair_history,
       start_time >= epoch_ms(TIMESTAMPTZ '2026-03-01 00:00:00+00') - lookback_days * 86400000::BIGINT
           AS is_listed
FROM (SELECT DISTINCT * FROM job_runs) JOIN monitored_jobs USING (job_id)
WHERE state.life_cycle_state IN ('TERMINATED', 'SKIPPED', 'INTERNAL_ERROR')
