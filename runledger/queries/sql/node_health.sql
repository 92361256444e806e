-- uses: complete_invocations
SELECT * FROM node_results
SEMI JOIN complete_invocations
USING (workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id)
