WITH RECURSIVE first_answers AS (
    SELECT * FROM replies WHERE call_no <= 1 QUALIFY call_no = max(call_no) OVER (PARTITION BY url, per_page, page)
),
walk AS (
    SELECT DISTINCT url AS parent_url, 0 AS page, 0 AS resp_status, 100 AS record_count
    FROM issue_loading WHERE comment_state = 'TO_DO'
    UNION ALL
    SELECT parent_url, walk.page + 1, coalesce(a.resp_status, 404), a.record_count
    FROM walk LEFT JOIN first_answers a ON url = parent_url || '/comments' AND per_page = 100 AND a.page = walk.page + 1
    WHERE walk.record_count >= 100
)
SELECT *, CASE WHEN record_count >= 100 THEN 'more' WHEN record_count < 100 THEN 'last' ELSE 'failed' END AS verdict
FROM walk WHERE page > 0
