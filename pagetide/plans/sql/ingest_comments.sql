-- Each row of the walk is a call about to be made, beside the page and body that the call before it loaded.
WITH RECURSIVE walk AS (
    SELECT DISTINCT url AS parent_url, 1 AS page, 1 AS attempt, true AS goes_on, 0 AS loaded_page, NULL::VARCHAR
        AS loaded
    FROM issue_loading WHERE comment_state = 'TO_DO' AND EXISTS (SELECT 1 FROM api_tokens WHERE is_enable)
    UNION ALL
    SELECT parent_url, if(record_count IS NULL, w.page, w.page + 1), if(record_count IS NULL, attempt + 1, 1),
        coalesce(record_count >= 100, attempt < 10), w.page, if(record_count IS NULL, NULL, resp_text)
    FROM (SELECT *, parent_url || '/comments' AS url, 100 AS per_page FROM walk WHERE goes_on) w
    LEFT JOIN replies r ON r.url = w.url AND r.per_page = w.per_page AND r.page = w.page
        AND attempt >= call_no AND attempt < next_call_no
)
SELECT parent_url, comment_id, loaded_page AS page, user_id, created_at, body
FROM walk JOIN body_records ON resp_text = loaded
WHERE comment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_url, comment_id ORDER BY loaded_page DESC, record_index DESC) = 1
