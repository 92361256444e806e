-- uses: complete_invocations
WITH executions AS (
    SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count,
           invocation_id, unique_id, generated_at,
           bool_or(status IN ('error', 'fail', 'runtime error')) AS failed
    FROM node_results JOIN complete_invocations USING (
        workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, invocation_id)
    GROUP BY ALL
    HAVING NOT bool_and(status = 'skipped')),
placed AS (
    SELECT *, count(*) FILTER (NOT failed) OVER history AS sound_before,
           min(generated_at) FILTER (NOT failed)
               OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM executions
    WINDOW history AS (
        PARTITION BY workspace_id, job_id, unique_id
        ORDER BY generated_at, job_run_id, repair_count, task_run_id, execution_count, invocation_id))
SELECT workspace_id, job_id, unique_id,
       row_number() OVER (PARTITION BY workspace_id, job_id, unique_id ORDER BY sound_before)::INT
           AS outage_number,
       min(generated_at) AS started_at, recovered_at, count(*) AS failed_executions,
       count(DISTINCT job_run_id) AS failed_runs,
       (epoch_us(recovered_at) - epoch_us(min(generated_at))) / 1e6 AS outage_seconds
FROM placed
WHERE failed
GROUP BY workspace_id, job_id, unique_id, sound_before, recovered_at
