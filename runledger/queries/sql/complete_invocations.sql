-- uses: reconciled_invocations
SELECT * FROM reconciled_invocations
SEMI JOIN (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
                  invocation_id
           FROM capture_registry
           WHERE capture_status = 'COMPLETE' AND archive_sha256 IS NOT NULL
           GROUP BY ALL
           HAVING count(*) = 1)
USING (workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id)
