SELECT id, begin_timestamp, resp_status, resp_headers, resp_text, end_timestamp, error, false AS completed
FROM request_log WHERE id NOT IN (SELECT log_id FROM fetch_results)
UNION ALL
SELECT DISTINCT id, begin_timestamp, r.resp_status, nullif(nullif(r.resp_headers, ''), '{}'), nullif(r.resp_text, ''),
    r.end_timestamp, left(nullif(r.error, ''), 4096), true
FROM request_log JOIN fetch_results r ON log_id = id
