WITH dealt AS (
    SELECT *, (block_no - 1) // tokens + 1 AS round_no, base_object_url || '/comments' AS url
    FROM backlog JOIN (SELECT *, count(*) OVER ()
        AS tokens FROM open_tokens) ON (block_no - 1) % tokens + 1 = token_rank
)
SELECT token_id, base + to_milliseconds(720 * row_number() OVER (PARTITION BY token_id ORDER BY round_no, url))
    AS execute_at,
    round_no, base_object_url, url
FROM dealt
