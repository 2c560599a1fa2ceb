SELECT id AS request_id, token_id, resp_status, retry_count + 1 AS retry_count, fate AS action,
    CASE WHEN fate = 'retry' THEN tail
        + to_milliseconds(7000 * throttles + 720 * row_number()
            OVER (PARTITION BY token_id, fate ORDER BY end_timestamp, id))
    END AS execute_at,
    CASE WHEN fate = 'dead_letter' THEN now END AS closed_at
FROM fates
WHERE fate IN ('retry', 'dead_letter')
