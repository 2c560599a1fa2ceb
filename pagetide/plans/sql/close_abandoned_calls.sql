SELECT id, token_id, url, begin_timestamp + INTERVAL 120 SECOND AS end_timestamp, 0 AS resp_status, 'abandoned' AS error
FROM request_log l JOIN clock ON begin_timestamp < now - INTERVAL 120 SECOND
WHERE l.end_timestamp IS NULL AND id NOT IN (SELECT log_id FROM fetch_results)
