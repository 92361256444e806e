-- uses: complete_invocations
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       invocation_id, total_nodes
FROM complete_invocations
