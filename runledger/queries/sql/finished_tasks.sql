-- uses: finished_runs
SELECT workspace_id, job_id, job_run_id, task.run_id AS task_run_id, start_time, task, is_listed,
       coalesce(task.attempt_number, 0) AS attempt_number,
       lower(regexp_replace(coalesce(task.state.result_state, task.status.termination_details.code),
                            '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS word,
       CASE WHEN NOT regexp_full_match(word, '[^\x00-\x1f]{1,128}') OR word IS NULL THEN 'unknown'
            WHEN task.state.result_state IS NOT NULL THEN word
            WHEN word = 'run_execution_error' THEN 'failed'
            WHEN word = 'timed_out' THEN 'timedout'
            WHEN word = 'cancelled' THEN 'canceled'
            ELSE word END AS upstream_result_state
FROM (SELECT *, unnest(tasks) AS task, generate_subscripts(tasks, 1) AS place FROM finished_runs)
WHERE task.task_key = task_key AND task.run_id IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY job_run_id, task.run_id)
