-- open: error
SELECT id AS request_id,
    CASE WHEN NOT (has_params AND has_headers) THEN 'request'
        WHEN error <> '' OR c.resp_status < 1 THEN 'transport'
        WHEN c.resp_status < 400 AND c.record_count IS NULL THEN 'body' END AS failed_stage,
    if(failed_stage IS NULL, c.resp_status, 0) AS resp_status,
    if(failed_stage IS NULL, coalesce(c.record_count, 0), NULL) AS record_count
FROM next_calls c
