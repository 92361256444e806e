-- uses: build_tasks, repair_entries
SELECT workspace_id, job_id, job_run_id, task_run_id,
       bool_or(is_task) AS in_tasks, bool_or(NOT is_task) AS in_repair_history
FROM (SELECT workspace_id, job_id, job_run_id, task_run_id, true AS is_task FROM build_tasks
      UNION ALL
      SELECT workspace_id, job_id, job_run_id, task_run_id, false FROM repair_entries)
WHERE task_run_id IS NOT NULL
GROUP BY ALL
