SELECT token_id,
    base + to_milliseconds(720 * row_number() OVER (PARTITION BY token_id ORDER BY base_object_url || '/comments'))
        AS execute_at,
    base_object_url, base_object_url || '/comments' AS url, 'comments' AS object_type, 'unprocessed' AS state,
    0 AS retry_count, 1 AS page, 100 AS per_page, now AS created_at
FROM backlog JOIN open_tokens ON token_rank = block_no JOIN clock ON true
