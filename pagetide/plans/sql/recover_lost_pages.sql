WITH latest AS (
    SELECT * FROM calls WHERE record_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY begin_timestamp DESC, id DESC) = 1
)
SELECT url, parent_url, id AS log_id, token_id, per_page, page + 1 AS next_page
FROM latest
WHERE record_count >= per_page
    AND url NOT IN (SELECT url FROM object_queue)
    AND NOT EXISTS (SELECT 1 FROM object_history WHERE object_url = url AND state = 'unprocessed'
        AND closed_at >= begin_timestamp)
