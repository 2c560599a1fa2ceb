-- What the service reads from each params or headers text.
SELECT text,
    max(number) FILTER (name = 'page' AND number BETWEEN 1 AND 2147483647)::INTEGER AS page,
    max(number) FILTER (name = 'per_page' AND number BETWEEN 1 AND 2147483647)::INTEGER AS per_page,
    last(number ORDER BY place) FILTER (lower(name) = 'x-ratelimit-remaining') AS remaining,
    last(number ORDER BY place) FILTER (lower(name) = 'x-ratelimit-reset') AS reset,
    replace(replace(replace(
        string_agg(url_encode(name) || '=' || url_encode(decoded), '&' ORDER BY name)
            FILTER (kind IN ('VARCHAR', 'BOOLEAN') OR number IS NOT NULL),
        '%20', '+'), '~', '%7E'), '%2A', '*') AS query
FROM json_objects LEFT JOIN json_members USING (text)
GROUP BY text
