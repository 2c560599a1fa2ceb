-- open: req_headers
WITH names AS (
    SELECT text, coalesce(string_agg(name, ',' ORDER BY name) FILTER (lower(name) <> 'authorization'), '')
        AS header_names,
        bool_or(lower(name) = 'authorization') AS removed
    FROM json_objects LEFT JOIN json_members USING (text)
    GROUP BY text
)
SELECT l.id, header_names, removed IS TRUE AS had_authorization,
    if(value <> '', replace(resp_text, value, '***'), resp_text) AS resp_text,
    if(value <> '', replace(error, value, '***'), error) AS error
FROM request_log l LEFT JOIN names ON text = req_headers LEFT JOIN api_tokens t ON t.id = token_id
