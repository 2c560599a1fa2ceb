-- Each request beside the reply to its next call.
SELECT q.*, coalesce(r.resp_status, 404) AS resp_status, r.resp_text, r.error, r.record_count
FROM requests q
LEFT JOIN replies r ON r.url = q.url AND r.per_page = q.per_page AND r.page = q.page
    AND retry_count + 1 >= call_no AND retry_count + 1 < next_call_no
