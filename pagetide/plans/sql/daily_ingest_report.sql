SELECT coalesce(day, 'all') AS log_day, coalesce(c.outcome, 'all') AS outcome, count(*) AS attempts,
    count(DISTINCT url) AS urls, count(DISTINCT token_id) AS tokens,
    coalesce(sum(record_count), 0)::BIGINT AS records, coalesce(sum(strlen(resp_text)), 0)::BIGINT AS body_bytes
FROM (SELECT *, strftime(begin_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day FROM calls) c
GROUP BY CUBE (day, c.outcome)
HAVING count(*) > 0
