-- open: token_id, execute_at
SELECT DISTINCT base_object_url, base_object_url || '/comments' AS url, 1 AS page, 'unprocessed' AS state
FROM backlog WHERE EXISTS (SELECT 1 FROM open_tokens)
