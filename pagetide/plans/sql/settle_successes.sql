SELECT id AS request_id, token_id, base_object_url, page, record_count, fate = 'complete' AS parent_done,
    if(parent_done, NULL, page + 1) AS next_page,
    if(parent_done, NULL, tail + to_milliseconds(720 * row_number()
        OVER (PARTITION BY token_id, fate ORDER BY end_timestamp, id)))
        AS next_execute_at
FROM fates
WHERE fate IN ('complete', 'next_page')
