WITH waiting AS (
    SELECT coalesce(nullif(regexp_extract(base_object_url, '/repos/([^/]+/[^/]+)/', 1), ''), 'unknown') AS repository,
        count(*) AS parents, min(backlog_rank) AS first_rank
    FROM backlog GROUP BY 1
),
spent AS (SELECT repository, count(*) AS made, count(DISTINCT url) AS urls FROM calls GROUP BY 1),
enabled AS (SELECT nullif(count(*), 0) AS tokens FROM api_tokens WHERE is_enable)
SELECT repository, parents, coalesce((parents * made + urls - 1) // urls, parents) AS expected_calls,
    now + to_milliseconds(720 * ((sum(expected_calls) OVER (ORDER BY first_rank) + tokens - 1) // tokens)) AS finish_at
FROM waiting LEFT JOIN spent USING (repository) JOIN enabled ON true JOIN clock ON true
