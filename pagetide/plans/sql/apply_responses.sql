SELECT id AS source_id, fate AS origin, token_id, url, if(fate = 'next_page', page + 1, page) AS page,
    CASE fate WHEN 'kept' THEN retry_count WHEN 'retry' THEN retry_count + 1 ELSE 0 END AS retry_count,
    if(fate = 'kept', state, 'unprocessed') AS state, if(fate = 'kept', uuid, NULL) AS uuid,
    CASE WHEN fate = 'kept' THEN execute_at
        ELSE tail + to_milliseconds(720 * row_number()
            OVER (PARTITION BY token_id, fate = 'kept' ORDER BY end_timestamp, id))
    END + to_seconds(7 * throttles) AS execute_at
FROM fates
WHERE fate IN ('kept', 'retry', 'next_page')
