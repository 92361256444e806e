-- uses: staged_attempt_scan
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
       count(*) AS occurrences, code AS error_code
FROM (SELECT *, 'DUPLICATE_REGISTRY_KEY' AS code FROM capture_registry
      UNION ALL BY NAME
      SELECT *, 'DUPLICATE_ATTEMPT_STAGING' AS code FROM staged_attempt_scan
      WHERE COLUMNS('_(id|count)$') IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
