-- uses: node_health
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       resource_type, unique_id, status, failures, execution_seconds, ingested_at
FROM node_health
WHERE status IN ('warn', 'partial success', 'error', 'fail', 'runtime error')
