-- uses: job_health
SELECT workspace_id, job_id, date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS run_month,
       count(DISTINCT job_run_id) AS runs,
       count(DISTINCT finished_id) AS finished_runs,
       finished_runs - count(DISTINCT finished_id) FILTER (evidence_status <> 'COMPLETE')
           AS covered_runs,
       count(DISTINCT finished_id) FILTER (evidence_status IN ('MISSING', 'NOT_PRODUCED'))
           AS missing_runs,
       covered_runs / nullif(finished_runs, 0) AS coverage
FROM (SELECT *, if(result_state IS NULL, NULL, job_run_id) AS finished_id FROM job_health)
GROUP BY 1, 2, 3
