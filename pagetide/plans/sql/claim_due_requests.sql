-- open: uuid
SELECT q.id, token_id, url, execute_at, retry_count, 'to_process' AS state, now AS updated_at,
    value IS NOT NULL AS has_credential
FROM object_queue q JOIN api_tokens t ON t.id = token_id JOIN clock ON true
WHERE state = 'unprocessed' AND uuid IS NULL
    AND execute_at >= now - INTERVAL 100 MILLISECOND AND execute_at < now + INTERVAL 100 MILLISECOND
