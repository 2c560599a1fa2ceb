SELECT id, token_id, base_object_url, execute_at, execute_at + INTERVAL 120 SECOND AS expired_at
FROM object_queue
WHERE execute_at IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM fetch_results WHERE request_id = id
        AND end_timestamp <= execute_at + INTERVAL 120 SECOND)
