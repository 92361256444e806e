SELECT count(*) FILTER (capture_status IN ('RETRYABLE_ERROR', 'UPLOAD_FAILED')
                        OR staging_cleanup_status = 'PENDING') AS unresolved
FROM capture_registry
