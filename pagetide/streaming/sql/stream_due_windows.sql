SELECT make_timestamptz((epoch_us(execute_at) + 100000) // 200000 * 200000) AS tick, count(*) AS requests,
    count(*) FILTER (state = 'unprocessed' AND uuid IS NULL) AS claimable
FROM object_queue WHERE execute_at IS NOT NULL GROUP BY 1
