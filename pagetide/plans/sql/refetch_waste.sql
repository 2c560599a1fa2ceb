SELECT url, page, per_page, count(*) AS fetches, count(*) FILTER (same) AS unchanged,
    min(begin_timestamp) AS first_at, max(begin_timestamp) AS last_at
FROM (
    SELECT *, resp_text = lag(resp_text) OVER (PARTITION BY url, page, per_page ORDER BY begin_timestamp, id) AS same
    FROM calls WHERE record_count IS NOT NULL
)
GROUP BY url, page, per_page
HAVING count(*) >= 2
