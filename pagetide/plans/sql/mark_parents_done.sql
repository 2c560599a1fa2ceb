SELECT url, if(finished, 'DONE', p.comment_state) AS comment_state,
    finished AND p.comment_state IS DISTINCT FROM 'DONE' AS changed
FROM (
    SELECT *, url IN (SELECT base_object_url FROM fates WHERE fate IN ('complete', 'dead_letter')) AS finished
    FROM issue_loading
) p
