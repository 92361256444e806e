SELECT workspace_id, job_id, run_id,
       min(period_start_time) OVER run AS started_at, max(period_end_time) OVER run AS ended_at,
       sum(date_diff('second', period_start_time AT TIME ZONE 'UTC',
                     period_end_time AT TIME ZONE 'UTC')) OVER run::BIGINT AS active_seconds,
       result_state,
       if(result_state IS NULL, NULL, termination_code) AS termination_code,
       if(result_state IS NULL, NULL, trigger_type) AS trigger_type,
       if(result_state IS NULL, NULL, run_type) AS run_type
FROM (SELECT try_cast(regexp_extract(COLUMNS('_id$'), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT),
             * EXCLUDE (workspace_id, job_id, run_id)
      FROM job_timeline
      WHERE period_start_time >= TIMESTAMPTZ '2025-03-01 00:00:00+00') AS slices
SEMI JOIN monitored_jobs USING (workspace_id, job_id)
WHERE run_id IS NOT NULL
WINDOW run AS (PARTITION BY workspace_id, job_id, run_id)
QUALIFY row_number() OVER (run ORDER BY result_state IS NULL, period_end_time DESC NULLS LAST,
    result_state DESC, slices.termination_code DESC NULLS LAST,
    slices.trigger_type DESC NULLS LAST,
    slices.run_type DESC NULLS LAST) = 1
