WITH found AS (
    SELECT 'id' AS found_by, * FROM object_queue WHERE id IN (SELECT request_id FROM fetch_results)
    UNION ALL
    SELECT 'uuid', * FROM object_queue
    WHERE uuid = (SELECT uuid FROM object_queue WHERE uuid IS NOT NULL ORDER BY updated_at DESC, uuid DESC LIMIT 1)
)
SELECT found_by, found.id, token_id, url, state, uuid, execute_at, retry_count, value IS NOT NULL AS has_credential
FROM found JOIN api_tokens t ON t.id = token_id
