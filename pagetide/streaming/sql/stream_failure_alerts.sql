SELECT make_timestamptz((epoch_us(end_timestamp) // 300000000 - back) * 300000000) AS window_start, count(*)
    AS attempts,
    count(*) FILTER (outcome = 'exception' OR resp_status >= 500) AS faults,
    count(*) FILTER (outcome = 'throttled') AS throttled,
    attempts >= 20 AND 4 * faults >= attempts AS alert
FROM calls, (VALUES (0), (1)) AS windows(back)
WHERE outcome <> 'open' GROUP BY 1
