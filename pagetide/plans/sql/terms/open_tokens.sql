-- The tokens that a fill serves, numbered, with the instant that their new slots count from.
SELECT token_id, row_number() OVER (ORDER BY token_id) AS token_rank,
    CASE WHEN tail IS NULL THEN now + INTERVAL 3 SECOND ELSE greatest(tail, now) END AS base
FROM token_loads JOIN clock ON true
WHERE underfilled
