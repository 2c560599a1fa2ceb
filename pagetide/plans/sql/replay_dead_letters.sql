SELECT object_url AS url, coalesce(p.page, 1) AS page, coalesce(p.per_page, 100) AS per_page,
    count(DISTINCT closed_at) FILTER (state = 'unprocessed') AS dead_letters,
    min(closed_at) FILTER (state = 'unprocessed') AS first_closed_at,
    max(closed_at) FILTER (state = 'unprocessed') AS last_closed_at
FROM object_history LEFT JOIN json_readings p ON text = params
WHERE object_url NOT IN (SELECT url FROM object_queue)
GROUP BY 1, 2, 3
HAVING dead_letters > 0 AND (max(updated_at) FILTER (state = 'processed') > last_closed_at) IS NOT TRUE
