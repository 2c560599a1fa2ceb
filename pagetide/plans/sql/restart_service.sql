WITH tokens AS (SELECT id AS token_id, row_number() OVER (ORDER BY id) AS block_no FROM api_tokens WHERE is_enable),
pending AS (
    SELECT url AS parent, (row_number() OVER (ORDER BY url) + 199) // 200 AS block_no
    FROM issue_loading WHERE comment_state = 'TO_DO'
)
SELECT token_id,
    now + to_milliseconds(3000 + 720 * row_number() OVER (PARTITION BY token_id ORDER BY parent || '/comments'))
        AS execute_at,
    parent AS base_object_url, parent || '/comments' AS url, 1 AS page, 0 AS retry_count,
    (SELECT count(*) FROM object_queue q WHERE q.base_object_url = parent) AS discarded
FROM pending JOIN tokens USING (block_no) JOIN clock ON true
