-- uses: node_health
SELECT review_id, phase_order, phase, if(unique_id IS NULL, 'MISSING', 'FOUND') AS match_status,
       resource_type, node_name, status, execution_seconds, failures, rows_affected
FROM review_keys NATURAL LEFT JOIN node_health
