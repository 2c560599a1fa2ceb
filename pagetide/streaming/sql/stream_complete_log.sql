SELECT DISTINCT id, token_id, url, r.resp_status, epoch_us(r.end_timestamp) - epoch_us(begin_timestamp) AS duration_us,
    left(nullif(r.error, ''), 4096) AS error
FROM request_log l JOIN fetch_results r ON log_id = id
WHERE l.end_timestamp IS NULL
