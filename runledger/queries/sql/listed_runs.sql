-- uses: finished_runs
SELECT * EXCLUDE (is_listed) FROM finished_runs WHERE is_listed
