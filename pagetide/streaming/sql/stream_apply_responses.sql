-- open: execute_at
SELECT id AS source_id, token_id, fate,
    CASE WHEN fate IN ('kept', 'retry') THEN page WHEN fate = 'next_page' THEN page + 1 END AS page,
    CASE fate WHEN 'kept' THEN retry_count WHEN 'retry' THEN retry_count + 1 WHEN 'next_page' THEN 0 END AS retry_count
FROM fates
