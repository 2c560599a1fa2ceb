SELECT token_id, to_timestamp(floor(epoch(begin_timestamp) / 3600) * 3600) AS hour_start, count(*) AS attempts,
    count(*) FILTER (outcome = 'ok') AS ok_attempts, count(*) FILTER (outcome = 'throttled') AS throttled,
    min(remaining) AS min_remaining, count(*) / 5000 AS quota_share
FROM calls GROUP BY 1, 2
