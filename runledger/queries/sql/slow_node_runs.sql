-- uses: complete_invocations
SELECT * EXCLUDE (recent),
       (recent[(len(recent) + 1) // 2] + recent[len(recent) // 2 + 1]) / 2 AS baseline_seconds
FROM (SELECT *, list_sort(list(execution_seconds) OVER (
                 PARTITION BY workspace_id, job_id, unique_id
                 ORDER BY generated_at, job_run_id, repair_count, task_run_id, execution_count,
                          invocation_id
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)) AS recent
      FROM (SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
                   invocation_id, unique_id, generated_at, max(execution_seconds) AS execution_seconds
            FROM node_results JOIN complete_invocations USING (
                workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
                invocation_id)
            WHERE status IN ('success', 'pass')
            GROUP BY ALL))
WHERE len(recent) >= 5 AND baseline_seconds > 0 AND execution_seconds > 3 * baseline_seconds
