WITH groups AS (
    SELECT (closed_at AT TIME ZONE 'UTC')::DATE AS closed_day, if(state = 'processed', 'success', 'dead_letter')
        AS ending,
        count(*) AS n, list_sort(list(epoch_us(closed_at) - epoch_us(created_at))) AS delays, avg(retry_count)
            AS mean_attempts
    FROM (SELECT DISTINCT * FROM object_history WHERE closed_at IS NOT NULL)
    GROUP BY 1, 2
)
SELECT closed_day, ending, n AS requests, delays[(n * 50 + 99) // 100] AS median_us, delays[(n * 95 + 99) // 100]
    AS p95_us,
    delays[n] AS max_us, mean_attempts
FROM groups
