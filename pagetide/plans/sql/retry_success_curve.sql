SELECT attempt_no, previous_outcome, count(*) AS attempts, count(*) FILTER (outcome = 'ok') AS successes,
    successes / attempts AS success_rate
FROM (
    SELECT outcome, row_number() OVER request AS attempt_no, lag(outcome, 1, 'none') OVER request AS previous_outcome
    FROM calls WHERE outcome <> 'open'
    WINDOW request AS (PARTITION BY request_id ORDER BY begin_timestamp, id)
)
GROUP BY attempt_no, previous_outcome
