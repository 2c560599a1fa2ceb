WITH comments AS (
    SELECT *, arg_min(user_id, (created_at, comment_id)) FILTER (user_id IS NOT NULL AND created_at IS NOT NULL)
        OVER (PARTITION BY parent_url) AS opener
    FROM sightings WHERE is_latest
)
SELECT parent_url, count(comment_id) AS comments, count(DISTINCT user_id) AS participants,
    min(created_at) AS first_at, max(created_at) AS last_at,
    (epoch(min(created_at) FILTER (user_id <> opener)) - epoch(min(created_at) FILTER (user_id = opener)))::BIGINT
        AS first_reply_seconds
FROM (SELECT DISTINCT parent_url FROM calls WHERE record_count IS NOT NULL) LEFT JOIN comments USING (parent_url)
GROUP BY parent_url
