-- uses: complete_invocations
WITH builds AS (
    SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id,
           row_number() OVER job AS step, lag(invocation_id) OVER job AS previous_invocation_id
    FROM complete_invocations
    WHERE command = 'build'
    WINDOW job AS (PARTITION BY workspace_id, job_id ORDER BY
        generated_at, job_run_id, repair_count, task_run_id, execution_count, invocation_id)),
contents AS (
    SELECT workspace_id, job_id, step, unique_id, true AS present,
           max(rows_affected) FILTER (resource_type = 'seed') AS seed_rows
    FROM builds NATURAL JOIN node_results
    GROUP BY ALL)
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id,
       unique_id, previous_invocation_id, change_kind, rows_before, rows_after
FROM (SELECT workspace_id, job_id, step, unique_id,
             earlier.seed_rows AS rows_before, later.seed_rows AS rows_after,
             CASE WHEN earlier.present IS NULL THEN 'ADDED' WHEN later.present IS NULL THEN 'REMOVED'
                  WHEN rows_before <> rows_after THEN 'SEED_ROWS' END AS change_kind
      FROM contents AS later
      FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM contents) AS earlier
           USING (workspace_id, job_id, step, unique_id))
JOIN builds USING (workspace_id, job_id, step)
WHERE step > 1 AND change_kind IS NOT NULL
