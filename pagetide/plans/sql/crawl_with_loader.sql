-- Each row of the walk is a call: a request's next one, and then the first call of every page after a full one.
WITH RECURSIVE walk AS (
    SELECT q.id, token_id, value, url, per_page, page, retry_count + 1 AS attempt
    FROM requests q JOIN api_tokens t ON t.id = token_id
    WHERE has_params AND has_headers AND value IS NOT NULL
    UNION ALL
    SELECT id, token_id, value, w.url, w.per_page, w.page + 1, 1
    FROM walk w
    JOIN replies r ON r.url = w.url AND r.per_page = w.per_page AND r.page = w.page
        AND attempt >= call_no AND attempt < next_call_no
    WHERE record_count >= w.per_page
)
SELECT id AS request_id, w.page, token_id, w.url,
    if(r.error <> '', 0, coalesce(r.resp_status, 404)) AS resp_status,
    if(r.error <> '', NULL, nullif(r.resp_text, '')) AS resp_text,
    CASE WHEN r.error <> '' THEN left(r.error, 4096)
        WHEN r.resp_status BETWEEN 1 AND 399 AND record_count IS NULL THEN 'bad_body' END AS error,
    sha256('token ' || value) AS credential_sha256
FROM walk w
LEFT JOIN replies r ON r.url = w.url AND r.per_page = w.per_page AND r.page = w.page
    AND attempt >= call_no AND attempt < next_call_no
