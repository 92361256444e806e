SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       count(capture_status) AS registry_rows, count(command) AS invocation_rows,
       count(unique_id) AS node_rows, count(DISTINCT unique_id) AS distinct_node_rows,
       registry_rows = 1 AND invocation_rows = 1 AND node_rows > 0 AND node_rows = distinct_node_rows
           AS passed
FROM (FROM capture_registry UNION ALL BY NAME FROM invocations UNION ALL BY NAME FROM node_results)
GROUP BY 1, 2, 3, 4, 5, 6
