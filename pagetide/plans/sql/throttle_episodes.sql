WITH numbered AS (
    SELECT token_id, id, begin_timestamp, outcome,
        row_number() OVER (PARTITION BY token_id ORDER BY begin_timestamp, id) AS turn,
        turn - row_number() OVER (PARTITION BY token_id, outcome ORDER BY begin_timestamp, id) AS island
    FROM calls WHERE outcome <> 'open'
),
episodes AS (
    SELECT token_id, arg_min(id, turn) AS first_log_id, min(begin_timestamp) AS started_at, max(begin_timestamp)
        AS last_at,
        count(*) AS attempts, 7 * count(*) AS backoff_seconds, max(turn) AS last_turn
    FROM numbered WHERE outcome = 'throttled' GROUP BY token_id, island
)
SELECT * EXCLUDE (last_turn),
    (SELECT min(begin_timestamp) FROM numbered n WHERE n.token_id = e.token_id AND turn > last_turn AND outcome = 'ok')
        AS recovered_at
FROM episodes e
