SELECT job_id, run_id, start_time,
       row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id)::INT AS run_order,
       count(*) OVER (PARTITION BY job_id) AS run_count, run_count = 1 AS as_expected
FROM (SELECT DISTINCT * FROM job_runs)
WHERE "trigger" = 'ONE_TIME' AND state.life_cycle_state = 'TERMINATED'
  AND state.result_state = 'SUCCESS'
  AND start_time BETWEEN epoch_ms(TIMESTAMP '2026-01-01') AND epoch_ms(TIMESTAMP '2026-02-01')
