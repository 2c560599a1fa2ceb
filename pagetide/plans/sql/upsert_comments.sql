SELECT parent_url, comment_id, user_id, created_at, updated_at, body, first_seen, begin_timestamp AS last_seen
FROM sightings WHERE is_latest
