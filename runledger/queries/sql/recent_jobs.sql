-- uses: job_health
SELECT * FROM job_health
ORDER BY ended_at DESC NULLS LAST, workspace_id, job_id, job_run_id, native_task_run_id NULLS FIRST,
         repair_count NULLS FIRST, execution_count NULLS FIRST, invocation_id NULLS FIRST,
         capture_status NULLS FIRST
LIMIT 100
