SELECT 'planned' AS step, least((SELECT count(*) FROM backlog), (SELECT 150 * count(*) FROM open_tokens)) AS row_count
UNION ALL
SELECT 'due', count(*) FROM object_queue JOIN clock ON true
WHERE state = 'unprocessed' AND uuid IS NULL
    AND execute_at >= now - INTERVAL 100 MILLISECOND AND execute_at < now + INTERVAL 100 MILLISECOND
UNION ALL
SELECT 'expired', count(*) FROM object_queue JOIN clock ON execute_at < now - INTERVAL 120 SECOND
