-- Every token with its number of requests, its latest slot, and whether a fill would serve it.
SELECT t.id AS token_id, is_enable, count(q.id) AS depth, max(execute_at) AS tail,
    is_enable IS TRUE AND depth <= 50 AS underfilled
FROM api_tokens t LEFT JOIN object_queue q ON q.token_id = t.id
GROUP BY t.id, is_enable
