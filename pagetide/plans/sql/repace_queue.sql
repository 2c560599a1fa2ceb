WITH RECURSIVE waiting AS (
    SELECT id, token_id, execute_at, coalesce(execute_at, now) AS wanted,
        row_number() OVER (PARTITION BY token_id ORDER BY execute_at NULLS LAST, id) AS turn
    FROM object_queue JOIN clock ON state = 'unprocessed'
),
placed AS (
    SELECT id, token_id, execute_at, turn, wanted AS slot FROM waiting WHERE turn = 1
    UNION ALL
    SELECT w.id, w.token_id, w.execute_at, w.turn, greatest(wanted, slot + INTERVAL 720 MILLISECOND)
    FROM placed p JOIN waiting w ON w.token_id = p.token_id AND w.turn = p.turn + 1
)
SELECT id, token_id, execute_at AS old_execute_at, slot AS new_execute_at, execute_at IS DISTINCT FROM slot AS moved
FROM placed
