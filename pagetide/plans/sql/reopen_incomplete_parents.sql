WITH pages AS (
    SELECT DISTINCT url AS listing, per_page, page, record_count < per_page
        AS short FROM calls WHERE record_count IS NOT NULL
),
judged AS (
    SELECT *, page = (SELECT count(DISTINCT page) FROM pages o
                      WHERE o.listing = p.listing AND o.per_page = p.per_page AND o.page <= p.page) AS unbroken
    FROM pages p
)
SELECT url,
    CASE WHEN count(page) = 0 THEN 'never_loaded' WHEN bool_or(short AND unbroken) THEN 'complete'
        WHEN bool_or(short) THEN 'gap' ELSE 'cut_off' END AS verdict,
    count(DISTINCT [per_page, page]) FILTER (page IS NOT NULL) AS pages_loaded,
    if(verdict IN ('gap', 'cut_off'), 'TO_DO', 'DONE') AS new_state
FROM issue_loading LEFT JOIN judged ON listing = url || '/comments'
WHERE comment_state = 'DONE'
GROUP BY url
