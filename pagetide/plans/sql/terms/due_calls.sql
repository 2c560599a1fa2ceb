-- The calls made for the due and overdue requests.
SELECT q.id AS request_id, token_id, url, base_object_url, execute_at, page, per_page, retry_count + 1 AS attempt,
    has_params AND has_headers AS sent,
    if(sent, q.resp_status, 0) AS resp_status,
    if(sent, nullif(q.resp_text, ''), NULL) AS resp_text,
    if(sent, q.record_count, NULL) AS record_count,
    CASE WHEN NOT sent THEN 'bad_request'
        WHEN q.error <> '' THEN left(q.error, 4096)
        WHEN q.resp_status BETWEEN 1 AND 399 AND q.record_count IS NULL THEN 'bad_body' END AS error
FROM next_calls q JOIN api_tokens t ON t.id = token_id JOIN clock ON true
WHERE state = 'unprocessed' AND uuid IS NULL AND execute_at < now + INTERVAL 100 MILLISECOND AND value IS NOT NULL
