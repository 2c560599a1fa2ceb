SELECT c.id, c.token_id, object_type, resp_status, page, coalesce(record_count, 0) AS record_count, remaining,
    c.url || coalesce(if(contains(c.url, '?'), '&', '?') || query, '') AS full_url
FROM calls c LEFT JOIN object_queue q ON q.id = request_id
WHERE outcome <> 'open'
