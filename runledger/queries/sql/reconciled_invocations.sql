SELECT sole.*
FROM (SELECT * FROM invocations
      QUALIFY count(*) OVER (PARTITION BY
          workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
          invocation_id) = 1) AS sole
LEFT JOIN node_results USING (workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
    invocation_id)
GROUP BY ALL
HAVING count(unique_id) = min(total_nodes)
