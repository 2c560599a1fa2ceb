-- The queue with each request's page, page size and query, and whether its JSON can be read.
SELECT q.*, coalesce(p.page, 1) AS page, coalesce(p.per_page, 100) AS per_page, p.query,
    p.text IS NOT NULL AS has_params, h.text IS NOT NULL AS has_headers
FROM object_queue q
LEFT JOIN json_readings p ON p.text = params
LEFT JOIN json_objects h ON h.text = headers
