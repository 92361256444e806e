-- uses: finished_tasks, sweep_preflight, node_health
WITH judged AS (
    SELECT workspace_id, job_id, job_run_id, task_run_id, attempt_number, upstream_result_state,
           CASE WHEN count(capture_status) > 1 THEN 'AMBIGUOUS'
                WHEN count(capture_status) = 1 THEN min(capture_status)
                WHEN bool_or(is_listed) IS NOT TRUE THEN 'OUTSIDE_LOOKBACK'
                WHEN job_id IN (SELECT job_id FROM sweep_preflight) THEN 'DISCOVERY_FAILED'
                ELSE 'NOT_RECORDED' END AS evidence_status,
           if(count(capture_status) = 1, min(capture_error_code), NULL) AS capture_error_code
    FROM finished_tasks
    LEFT JOIN (SELECT * EXCLUDE (upstream_result_state) FROM capture_registry)
        USING (workspace_id, job_id, job_run_id, task_run_id)
    GROUP BY 1, 2, 3, 4, 5, 6)
SELECT DISTINCT failed.workspace_id, failed.job_id, failed.job_run_id, failed.task_run_id,
       failed.upstream_result_state, failed.evidence_status, failed.capture_error_code,
       node.unique_id, recovery.task_run_id AS recovery_task_run_id,
       recovery.evidence_status AS recovery_evidence_status
FROM judged failed
LEFT JOIN LATERAL (
    FROM judged later
    WHERE later.job_run_id = failed.job_run_id AND later.upstream_result_state = 'success'
      AND later.attempt_number > failed.attempt_number
    ORDER BY later.attempt_number, later.task_run_id LIMIT 1) recovery ON true
LEFT JOIN (SELECT *, 'COMPLETE' AS evidence_status FROM node_health
           WHERE status IN ('error', 'fail', 'runtime error')) node
    ON node.workspace_id = failed.workspace_id AND node.job_id = failed.job_id
   AND node.job_run_id = failed.job_run_id AND node.task_run_id = failed.task_run_id
   AND node.evidence_status = failed.evidence_status
WHERE failed.upstream_result_state NOT IN ('success', 'skipped', 'unknown')
