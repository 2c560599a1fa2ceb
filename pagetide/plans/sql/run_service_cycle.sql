WITH alive AS (
    SELECT q.*, now FROM object_queue q JOIN clock ON execute_at IS NULL OR execute_at >= now - INTERVAL 120 SECOND
),
routed AS (
    SELECT id, q.token_id, q.base_object_url, q.execute_at,
        CASE WHEN request_id IS NULL THEN 'kept'
            WHEN record_count >= per_page THEN 'next_page'
            WHEN record_count < per_page THEN 'complete'
            WHEN attempt >= 10 THEN 'dead_letter'
            ELSE 'retry' END AS fate,
        greatest(now, max(q.execute_at) OVER (PARTITION BY q.token_id)) AS tail,
        count(*) FILTER (resp_status IN (403, 429) AND error IS NULL) OVER (PARTITION BY q.token_id) AS throttles
    FROM alive q LEFT JOIN due_calls ON request_id = id
),
settled_queue AS (
    SELECT token_id, base_object_url,
        CASE WHEN fate = 'kept' THEN execute_at
            ELSE tail + to_milliseconds(720 * row_number() OVER (PARTITION BY token_id, fate = 'kept' ORDER BY id))
        END + to_seconds(7 * throttles) AS execute_at
    FROM routed WHERE fate IN ('kept', 'retry', 'next_page')
),
refilled AS (
    SELECT id AS token_id, row_number() OVER (ORDER BY id) AS block_no,
        if(max(execute_at) IS NULL, now + INTERVAL 3 SECOND, greatest(max(execute_at), now)) AS base
    FROM api_tokens LEFT JOIN settled_queue q ON q.token_id = id JOIN clock ON true
    WHERE is_enable GROUP BY id, now HAVING count(q.token_id) <= 50
),
waiting AS (
    SELECT (row_number() OVER (ORDER BY url) + 149) // 150 AS block_no
    FROM issue_loading WHERE comment_state = 'TO_DO' AND url NOT IN (SELECT base_object_url FROM routed)
),
events AS (
    SELECT id AS token_id, 'known' AS event, NULL::TIMESTAMPTZ AS execute_at FROM api_tokens
    UNION ALL SELECT token_id, 'expired', NULL FROM object_queue WHERE id NOT IN (SELECT id FROM alive)
    UNION ALL SELECT token_id, fate, NULL FROM routed
    UNION ALL SELECT token_id, 'queued', execute_at FROM settled_queue
    UNION ALL SELECT token_id, 'planned', base + to_milliseconds(720 * row_number() OVER (PARTITION BY token_id))
    FROM waiting JOIN refilled USING (block_no)
)
SELECT token_id,
    count(*) FILTER (event = 'expired') AS expired,
    count(*) FILTER (event IN ('complete', 'next_page', 'retry', 'dead_letter')) AS attempted,
    count(*) FILTER (event IN ('complete', 'next_page')) AS succeeded,
    count(*) FILTER (event = 'retry') AS retried,
    count(*) FILTER (event = 'dead_letter') AS dead_letters,
    count(*) FILTER (event = 'next_page') AS next_pages,
    count(*) FILTER (event = 'planned') AS planned,
    count(*) FILTER (event IN ('queued', 'planned')) AS depth,
    max(execute_at) AS tail
FROM events
GROUP BY token_id
