-- uses: idempotency_audit
SELECT run.job_id, job_run_id, task_run_id,
       CASE WHEN task_run_id IS NULL THEN 'TASK_UNRESOLVED'
            WHEN count(capture_status) = 0 THEN 'NOT_CAPTURED'
            WHEN count(capture_status) > 1 THEN 'REGISTRY_AMBIGUOUS'
            WHEN bool_and(capture_status = 'COMPLETE' AND capture_error_code IS NULL AND file_count = 2
                          AND archive_path || archive_sha256 || invocation_id IS NOT NULL) IS NOT TRUE
                THEN 'CAPTURE_INCOMPLETE'
            WHEN min(staging_cleanup_status) <> 'DELETED' THEN 'CLEANUP_PENDING'
            WHEN NOT bool_and(passed) THEN 'FACTS_INVALID'
            ELSE 'ACCEPTED' END AS verdict
FROM (SELECT DISTINCT job_id, run_id AS job_run_id,
             list_filter(tasks, lambda task: task.task_key = jobs.task_key) AS builds,
             if(len(builds) = 1, builds[1].run_id, NULL) AS task_run_id
      FROM job_runs JOIN monitored_jobs AS jobs USING (job_id)
      WHERE "trigger" = 'ONE_TIME' AND state.life_cycle_state = 'TERMINATED'
        AND state.result_state = 'SUCCESS') AS run
LEFT JOIN (FROM capture_registry NATURAL JOIN idempotency_audit) USING (job_run_id, task_run_id)
GROUP BY 1, 2, 3
