-- The elements of every body that is a JSON array, read as comments.
WITH elements AS (
    SELECT resp_text, element.key::INTEGER AS record_index, element.value AS record
    FROM (SELECT resp_text FROM request_log UNION SELECT resp_text FROM api_replies),
        json_each(CASE WHEN json_type(TRY_CAST(resp_text AS JSON)) = 'ARRAY' THEN resp_text::JSON END) AS element
)
SELECT *,
    CASE WHEN json_type(record, '$.id') LIKE '%BIGINT' THEN TRY_CAST(record ->> '$.id' AS BIGINT) END AS comment_id,
    CASE WHEN json_type(record, '$.user.id') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.user.id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(record, '$.user.login') = 'VARCHAR' THEN record ->> '$.user.login' END AS login,
    try_strptime(regexp_extract(record ->> '$.created_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z'), '%Y-%m-%dT%H:%M:%SZ')
        AT TIME ZONE 'UTC' AS created_at,
    try_strptime(regexp_extract(record ->> '$.updated_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z'), '%Y-%m-%dT%H:%M:%SZ')
        AT TIME ZONE 'UTC' AS updated_at,
    CASE WHEN json_type(record, '$.body') = 'VARCHAR' THEN record ->> '$.body' END AS body
FROM elements
