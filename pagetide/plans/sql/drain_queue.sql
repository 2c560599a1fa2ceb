-- Each row of the walk is a call about to be made, beside the page and record count of the call before it.
WITH RECURSIVE walk AS (
    SELECT id, if(has_params AND has_headers, url, NULL) AS url, per_page, page, retry_count + 1 AS attempt,
        true AS goes_on, NULL::INTEGER AS called_page, NULL::INTEGER AS loaded
    FROM requests
    UNION ALL
    SELECT id, w.url, w.per_page, if(record_count IS NULL, w.page, w.page + 1), if(record_count IS NULL, attempt + 1,
        1),
        coalesce(record_count >= w.per_page, attempt < 10), w.page, record_count
    FROM (SELECT * FROM walk WHERE goes_on) w
    LEFT JOIN replies r ON r.url = w.url AND r.per_page = w.per_page AND r.page = w.page
        AND attempt >= call_no AND attempt < next_call_no
)
SELECT id AS request_id, count(called_page) AS calls, count(loaded) AS pages, coalesce(sum(loaded), 0)::BIGINT
    AS records,
    max(called_page) AS last_page, if(bool_or(NOT goes_on AND loaded IS NULL), 'dead_letter', 'complete') AS result
FROM walk
GROUP BY id
