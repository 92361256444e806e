-- uses: run_health
SELECT review_id, phase_order, phase, if(captured_at IS NULL, 'MISSING', 'FOUND') AS match_status,
       generated_at, captured_at,
       upstream_result_state, capture_status, staging_cleanup_status, invocation_status,
       elapsed_seconds, COLUMNS('_nodes$')
FROM review_keys NATURAL LEFT JOIN run_health
