WITH masked AS (
    SELECT *, regexp_extract(error, '^[^\r\n]*') AS line,
        regexp_replace(line, 'https?://[^ ]*', '<url>', 'g') AS no_urls,
        regexp_replace(no_urls, 'token [^ ]+', 'token <secret>', 'g') AS no_secrets,
        trim(regexp_replace(regexp_replace(no_secrets, '[0-9]+', '#', 'g'), ' +', ' ', 'g'), ' ') AS signature
    FROM request_log WHERE error <> ''
)
SELECT signature, count(*) AS attempts, count(DISTINCT token_id) AS tokens, count(DISTINCT url) AS urls,
    min(begin_timestamp) AS first_seen, max(begin_timestamp) AS last_seen
FROM masked GROUP BY signature
