WITH other_headers AS (
    SELECT text, string_agg(name || chr(10) || decoded, chr(10)) AS others
    FROM json_members WHERE lower(name) <> 'authorization' GROUP BY text
),
leaking AS (
    SELECT l.id, [url, req_params, resp_headers, resp_text, error] AS texts,
        list(value ORDER BY length(value) DESC, value) AS secrets
    FROM request_log l
    LEFT JOIN other_headers ON text = req_headers
    JOIN (SELECT DISTINCT value FROM api_tokens WHERE value <> '')
        ON contains(concat_ws(chr(10), url, req_params, others, resp_headers, resp_text, error), value)
    GROUP BY ALL
),
masked AS (
    SELECT id,
        list_transform(texts, lambda t: list_reduce(secrets, lambda done, secret: replace(done, secret, '***'), t))
            AS texts
    FROM leaking
)
SELECT id, texts[1] AS url, texts[2] AS req_params, texts[3] AS resp_headers, texts[4] AS resp_text, texts[5] AS error
FROM masked
