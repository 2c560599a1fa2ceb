-- The log with each call's outcome. record_count is set for good pages only.
SELECT l.*,
    CASE WHEN end_timestamp IS NULL THEN 'open'
        WHEN error <> '' OR resp_status IS NULL OR resp_status < 1 THEN 'exception'
        WHEN resp_status < 400 THEN 'ok'
        WHEN resp_status IN (403, 429) THEN 'throttled'
        ELSE 'http_error' END AS outcome,
    CASE WHEN outcome = 'ok' AND json_type(TRY_CAST(resp_text AS JSON)) = 'ARRAY'
        THEN json_array_length(resp_text)::INTEGER END AS record_count,
    coalesce(p.page, 1) AS page, coalesce(p.per_page, 100) AS per_page, p.query, h.remaining, h.reset,
    regexp_replace(url, '/comments\z', '') AS parent_url,
    coalesce(nullif(regexp_extract(url, '/repos/([^/]+/[^/]+)/', 1), ''), 'unknown') AS repository
FROM request_log l
LEFT JOIN json_readings p ON p.text = req_params
LEFT JOIN json_readings h ON h.text = resp_headers
