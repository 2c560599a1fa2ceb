SELECT id, CASE WHEN has_params THEN url || coalesce(if(contains(url, '?'), '&', '?') || query, '') END AS full_url
FROM requests
