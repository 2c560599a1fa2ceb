SELECT base_object_url, object_url, token_id, params, created_at, updated_at, closed_at, state, retry_count,
    NULL::VARCHAR AS outcome, NULL::VARCHAR AS error
FROM object_history
UNION ALL
SELECT base_object_url, url, token_id, params, created_at, now, if(fate = 'retry', NULL, now),
    if(record_count IS NULL, 'unprocessed', 'processed'), retry_count + 1,
    CASE WHEN record_count IS NOT NULL THEN 'ok'
        WHEN error <> '' OR resp_status < 400 THEN 'exception'
        WHEN resp_status IN (403, 429) THEN 'throttled'
        ELSE 'http_error' END,
    CASE WHEN record_count IS NULL THEN left(coalesce(nullif(error, ''), nullif(resp_text, '')), 4096) END
FROM fates
WHERE fate <> 'kept'
