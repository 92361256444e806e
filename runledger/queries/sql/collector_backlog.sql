-- uses: evidence_gaps, pending_attempts, cleanup_worklist, sweep_preflight
SELECT * EXCLUDE (budget),
       if(blocked, NULL, ceil((gaps + unseen + retries) / greatest(budget, 1))::BIGINT)
           AS sweeps_needed
FROM (SELECT workspace_id, job_id,
             count(*) FILTER (kind = 'GAP') AS gaps, count(*) FILTER (kind = 'UNSEEN') AS unseen,
             count(*) FILTER (kind = 'RETRY') AS retries, count(*) FILTER (kind = 'CLEAN') AS cleanups,
             min(start_time) AS oldest_start_time,
             job_id IN (SELECT job_id FROM sweep_preflight) AS blocked,
             min(max_task_runs_per_sweep) AS budget
      FROM monitored_jobs
      LEFT JOIN (SELECT job_id, 'GAP' AS kind, start_time FROM evidence_gaps
                 UNION ALL SELECT job_id, work_kind, start_time FROM pending_attempts
                 UNION ALL SELECT job_id, 'CLEAN', NULL FROM cleanup_worklist WHERE error_code IS NULL)
           USING (job_id)
      GROUP BY workspace_id, job_id)
