SELECT s.parent_url, comment_id, s.begin_timestamp AS last_seen, min(c.begin_timestamp) AS missing_since
FROM sightings s JOIN calls c ON c.parent_url = s.parent_url AND c.begin_timestamp > s.begin_timestamp
WHERE is_latest AND page = 1 AND record_count < per_page
GROUP BY ALL
