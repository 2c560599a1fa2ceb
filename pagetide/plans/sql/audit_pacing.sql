WITH gaps AS (
    SELECT token_id, epoch_us(begin_timestamp)
        AS began, began - lag(began) OVER (PARTITION BY token_id ORDER BY began) AS gap,
        count(*) OVER (PARTITION BY token_id ORDER BY began RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
            AS in_hour
    FROM request_log
)
SELECT token_id, count(*) AS attempts, count(*) FILTER (gap < 520000) AS too_close, min(gap) AS min_gap_us,
    max(in_hour) AS peak_hour_attempts, max(in_hour) > 5000 AS over_quota
FROM gaps GROUP BY token_id
