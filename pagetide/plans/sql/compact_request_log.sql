SELECT id, (begin_timestamp AT TIME ZONE 'UTC')::DATE AS log_date,
    if(resp_text IS NULL, NULL, min(id) OVER (PARTITION BY resp_text)) AS body_id,
    nullif(count(resp_text) OVER (PARTITION BY resp_text), 0) AS body_uses,
    length(resp_text) AS body_chars
FROM request_log
