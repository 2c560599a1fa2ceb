WITH enabled AS (
    SELECT token_id, greatest(tail, now) AS tail, row_number() OVER (ORDER BY token_id) - 1
        AS place, count(*) OVER () AS tokens
    FROM token_loads JOIN clock ON is_enable
),
stranded AS (
    SELECT id, token_id AS old_token_id, row_number() OVER (ORDER BY id) - 1 AS turn
    FROM object_queue WHERE state = 'unprocessed' AND token_id NOT IN (SELECT token_id FROM enabled)
)
SELECT id, old_token_id, token_id AS new_token_id,
    tail + to_milliseconds(720 * row_number() OVER (PARTITION BY token_id ORDER BY id)) AS execute_at
FROM stranded LEFT JOIN enabled ON turn % tokens = place
