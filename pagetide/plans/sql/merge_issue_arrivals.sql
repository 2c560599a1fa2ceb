WITH latest AS (
    SELECT url, comment_state AS arrived FROM issue_arrivals
    WHERE url <> '' AND comment_state IN ('TO_DO', 'DONE')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY sent_at DESC, comment_state = 'DONE') = 1
)
SELECT coalesce(p.url, a.url) AS url, coalesce(arrived, p.comment_state) AS comment_state,
    CASE WHEN p.url IS NULL THEN 'inserted'
        WHEN arrived IS NULL OR arrived = p.comment_state THEN 'unchanged'
        ELSE 'updated' END AS action
FROM issue_loading p FULL JOIN latest a ON a.url = p.url
