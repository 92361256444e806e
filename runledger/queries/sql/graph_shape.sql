-- uses: complete_invocations
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id,
       generated_at, elapsed_seconds,
       count(*) FILTER (resource_type = 'seed') AS seed_nodes,
       count(*) FILTER (resource_type = 'model') AS model_nodes,
       count(*) FILTER (resource_type = 'test') AS test_nodes,
       count(*) FILTER (resource_type NOT IN ('seed', 'model', 'test')) AS other_nodes,
       (sum(rows_affected) FILTER (resource_type = 'seed'))::BIGINT AS seed_rows
FROM complete_invocations
LEFT JOIN node_results USING (
    workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id)
GROUP BY ALL
