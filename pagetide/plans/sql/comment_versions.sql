WITH flagged AS (
    SELECT *, sighting_no = 1 OR body IS DISTINCT FROM lag(body)
        OVER (PARTITION BY parent_url, comment_id ORDER BY sighting_no)
        AS starts
    FROM sightings
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY parent_url, comment_id ORDER BY sighting_no))::INTEGER
        AS version_no
    FROM flagged
)
SELECT parent_url, comment_id, version_no, body, count(*) AS sightings, min(begin_timestamp) AS valid_from,
    lead(valid_from) OVER (PARTITION BY parent_url, comment_id ORDER BY version_no) AS valid_to
FROM numbered GROUP BY parent_url, comment_id, version_no, body
