WITH RECURSIVE mentions AS (
    SELECT parent_url, regexp_replace(parent_url, '[^/]*\z', '') || unnest(regexp_extract_all(body, '#([0-9]+)', 1))
        AS target
    FROM sightings
),
links AS (
    SELECT DISTINCT unnest([parent_url, target]) AS url, unnest([target, parent_url]) AS other
    FROM mentions
    WHERE parent_url <> target AND parent_url IN (SELECT url FROM issue_loading)
        AND target IN (SELECT url FROM issue_loading)
),
reach AS (
    SELECT url, url AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN links USING (url) WHERE origin < other
)
SELECT url, neighbours, group_url, count(*) OVER (PARTITION BY group_url) AS group_size
FROM (SELECT url, count(*) AS neighbours FROM links GROUP BY url)
JOIN (SELECT url, min(origin) AS group_url FROM reach GROUP BY url) USING (url)
