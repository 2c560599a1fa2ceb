SELECT repository, (row_number() OVER (PARTITION BY repository ORDER BY count(*) DESC, user_id))::INTEGER AS user_rank,
    user_id, count(*) AS comments, count(DISTINCT parent_url) AS issues
FROM sightings WHERE is_latest AND user_id IS NOT NULL
GROUP BY repository, user_id
QUALIFY user_rank <= 10
