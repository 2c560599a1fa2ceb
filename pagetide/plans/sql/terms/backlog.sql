-- The pending, unqueued parents, numbered by url.
SELECT url AS base_object_url, row_number() OVER (ORDER BY url) AS backlog_rank, (backlog_rank + 149) // 150 AS block_no
FROM issue_loading
WHERE comment_state = 'TO_DO' AND url NOT IN (SELECT base_object_url FROM object_queue)
