-- uses: sweep_queue
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       work_kind, queue_position
FROM sweep_queue
WHERE queue_position <= max_task_runs_per_sweep
