-- uses: evidence_gaps, pending_attempts, sweep_preflight
SELECT items.* EXCLUDE (task_key), monitored_jobs.task_key, max_task_runs_per_sweep,
       row_number() OVER (
           PARTITION BY job_id
           ORDER BY work_kind <> 'GAP', work_kind = 'RETRY', last_attempted_at, start_time,
                    if(work_kind = 'GAP', NULL, task_run_id),
                    job_run_id, repair_count, task_run_id, execution_count)::INT AS queue_position
FROM (SELECT *, 'GAP' AS work_kind FROM evidence_gaps
      UNION ALL BY NAME
      SELECT * FROM pending_attempts) AS items
JOIN monitored_jobs USING (workspace_id, job_id)
ANTI JOIN sweep_preflight USING (job_id)
