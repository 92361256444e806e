SELECT capture_status, capture_error_code, staging_cleanup_status, staging_cleanup_error_code,
       count(*) AS attempts
FROM capture_registry
GROUP BY 1, 2, 3, 4
