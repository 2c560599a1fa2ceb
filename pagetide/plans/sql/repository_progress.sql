WITH issues AS (
    SELECT coalesce(nullif(regexp_extract(url, '/repos/([^/]+/[^/]+)/', 1), ''), 'unknown') AS repository,
        CASE WHEN url IN (SELECT base_object_url FROM object_queue) THEN 'queued'
            WHEN bool_or(comment_state = 'TO_DO') THEN 'waiting'
            WHEN bool_or(comment_state = 'DONE') THEN 'done' ELSE 'other' END AS stage
    FROM issue_loading GROUP BY url
)
SELECT repository, count(*) AS issues,
    count(*) FILTER (stage = 'queued') AS queued, count(*) FILTER (stage = 'waiting') AS waiting,
    count(*) FILTER (stage = 'done') AS done, count(*) FILTER (stage = 'other') AS other,
    done / count(*) AS done_share,
    (SELECT count(*) FROM calls c WHERE c.repository = i.repository) AS attempts,
    (SELECT max(begin_timestamp) FROM calls c WHERE c.repository = i.repository) AS last_attempt_at
FROM issues i GROUP BY repository
