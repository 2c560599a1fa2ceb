SELECT t.id AS token_id, column_name, count(*) AS log_rows, count(*) FILTER (cell.token_id <> t.id) AS foreign_rows,
    min(begin_timestamp) AS first_seen, max(begin_timestamp) AS last_seen
FROM request_log UNPIVOT (text FOR column_name IN (req_params, req_headers, resp_headers, resp_text, error)) AS cell
JOIN api_tokens t ON value <> '' AND contains(text, value)
GROUP BY t.id, column_name
