-- A stored request runs to its end if it can be sent, stays if it has no slot, and otherwise expires. A pending
-- parent that keeps no request is planned, if any token ever has room. Each row of the walk is a call.
WITH RECURSIVE latest AS (
    SELECT url, comment_state AS arrived FROM issue_arrivals
    WHERE url <> '' AND comment_state IN ('TO_DO', 'DONE')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY sent_at DESC, comment_state = 'DONE') = 1
),
merged AS (
    SELECT url AS parent_url, bool_or(coalesce(arrived, comment_state) = 'TO_DO') AS wanted
    FROM issue_loading FULL JOIN latest USING (url) GROUP BY ALL
),
stored AS (
    SELECT q.*, state = 'unprocessed' AND uuid IS NULL AND value IS NOT NULL
        AND execute_at >= now - INTERVAL 120 SECOND AS sendable
    FROM requests q JOIN clock ON true LEFT JOIN api_tokens t ON t.id = token_id
),
parents AS (
    SELECT * FROM merged FULL JOIN (
        SELECT base_object_url AS parent_url, count(*) - count(execute_at) AS queued, bool_or(sendable) AS goes_on
        FROM stored GROUP BY ALL
    ) USING (parent_url)
),
walk AS (
    SELECT * FROM (
        SELECT base_object_url AS parent_url, url, per_page, page, retry_count + 1 AS attempt,
            has_params AND has_headers AS sent
        FROM stored WHERE sendable
        UNION ALL
        SELECT parent_url, parent_url || '/comments', 100, 1, 1, true
        FROM parents
        WHERE wanted AND goes_on IS NOT TRUE AND coalesce(queued, 0) = 0 AND EXISTS (
            SELECT 1 FROM api_tokens t WHERE is_enable AND value IS NOT NULL
                AND (SELECT count(*) FROM object_queue WHERE token_id = t.id AND execute_at IS NULL) <= 50)
    )
    UNION ALL
    SELECT parent_url, w.url, w.per_page, if(record_count IS NULL, w.page, w.page + 1),
        if(record_count IS NULL, attempt + 1, 1), sent
    FROM walk w
    LEFT JOIN replies r ON r.url = if(sent, w.url, NULL) AND r.per_page = w.per_page AND r.page = w.page
        AND attempt >= call_no AND attempt < next_call_no
    WHERE coalesce(record_count >= w.per_page, attempt < 10)
),
attempts AS (
    SELECT parent_url, max(record_count) AS found, bool_or(record_count IS NULL AND attempt >= 10) AS dead,
        bool_or(record_count < w.per_page) AS short
    FROM walk w
    LEFT JOIN replies r ON r.url = if(sent, w.url, NULL) AND r.per_page = w.per_page AND r.page = w.page
        AND attempt >= call_no AND attempt < next_call_no
    GROUP BY parent_url, w.url, w.per_page, w.page, attempt
)
SELECT parent_url, count(dead) AS attempts, count(found) AS pages, coalesce(sum(found), 0)::BIGINT AS records,
    coalesce(max(queued), 0) AS queued, bool_or(dead) IS TRUE AS given_up,
    bool_or(wanted) IS TRUE AND bool_or(dead OR short) IS NOT TRUE AS pending
FROM parents LEFT JOIN attempts USING (parent_url)
GROUP BY parent_url
