SELECT DISTINCT parent_url, comment_id, updated_at, body FROM sightings
