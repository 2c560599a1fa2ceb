SELECT id, token_id, base_object_url, execute_at, retry_count, state, uuid
FROM object_queue JOIN clock ON true
WHERE execute_at IS NULL OR execute_at >= now - INTERVAL 120 SECOND
