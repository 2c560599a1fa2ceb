WITH RECURSIVE numbered AS (
    SELECT id, request_id, outcome = 'ok'
        AS ok, row_number() OVER (PARTITION BY request_id ORDER BY begin_timestamp, id) AS turn
    FROM calls WHERE outcome <> 'open'
),
walk AS (
    SELECT *, if(ok, 0, 1) AS failures FROM numbered WHERE turn = 1
    UNION ALL
    SELECT n.*, if(w.ok OR failures = 10, 0, failures) + if(n.ok, 0, 1)
    FROM walk w JOIN numbered n ON n.request_id = w.request_id AND n.turn = w.turn + 1
)
SELECT id AS log_id, request_id, failures,
    CASE WHEN ok THEN 'success' WHEN failures = 10 THEN 'dead_letter' ELSE 'retry' END AS decision
FROM walk
