WITH logged AS (
    SELECT token_id, url, page, count(*) AS made, count(record_count)
        AS good FROM calls WHERE outcome <> 'open' GROUP BY ALL
),
settled AS (
    SELECT token_id, object_url AS url, coalesce(p.page, 1) AS page, count(*) AS entered,
        count(*) FILTER (state = 'processed') AS processed
    FROM object_history LEFT JOIN json_readings p ON text = params GROUP BY 1, 2, 3
)
SELECT token_id, url, page, coalesce(made, 0) AS log_attempts, coalesce(good, 0) AS log_successes,
    coalesce(entered, 0) AS history_rows, coalesce(processed, 0) AS history_successes
FROM logged FULL JOIN settled USING (token_id, url, page)
WHERE log_attempts <> history_rows OR log_successes <> history_successes
