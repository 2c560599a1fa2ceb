WITH run AS (
    SELECT token_id, begin_timestamp FROM request_log WHERE resp_status >= 1
    QUALIFY bool_and(resp_status = 401) OVER (PARTITION BY token_id ORDER BY begin_timestamp DESC, id DESC)
)
SELECT id AS token_id, count(run.token_id) AS refusals, min(begin_timestamp) AS refused_since,
    if(t.is_enable AND refusals >= 10, false, t.is_enable) AS is_enable,
    t.is_enable IS TRUE AND refusals >= 10 AS changed
FROM api_tokens t LEFT JOIN run ON run.token_id = id
GROUP BY id, t.is_enable
