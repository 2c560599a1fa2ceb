SELECT token_id, last(c.remaining ORDER BY end_timestamp, id) AS remaining, max(end_timestamp) AS read_at,
    last(c.remaining ORDER BY end_timestamp, id) <= 0 AS exhausted,
    count(*) AS readings, count(*) FILTER (c.remaining <= 0) AS exhausted_readings
FROM calls c WHERE outcome <> 'open' AND c.remaining IS NOT NULL GROUP BY token_id
