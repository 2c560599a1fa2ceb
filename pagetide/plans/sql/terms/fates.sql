-- Each request beside its earliest fetch result, if any, with what becomes of it and its token's tail.
WITH earliest AS (
    SELECT *,
        CASE WHEN coalesce(error, '') = '' AND resp_status BETWEEN 1 AND 399
            AND json_type(TRY_CAST(resp_text AS JSON)) = 'ARRAY'
                THEN json_array_length(resp_text)::INTEGER END AS record_count
    FROM fetch_results
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_timestamp, log_id) = 1
)
SELECT q.*, resp_status, resp_text, error, end_timestamp, record_count, now,
    CASE WHEN log_id IS NULL THEN 'kept'
        WHEN record_count >= per_page THEN 'next_page'
        WHEN record_count < per_page THEN 'complete'
        WHEN retry_count >= 9 THEN 'dead_letter'
        ELSE 'retry' END AS fate,
    greatest(now, max(execute_at) OVER (PARTITION BY token_id)) AS tail,
    count(*) FILTER (resp_status IN (403, 429) AND coalesce(error, '') = '') OVER (PARTITION BY token_id) AS throttles
FROM requests q LEFT JOIN earliest ON request_id = id JOIN clock ON true
