WITH outer_members AS (
    SELECT log_id, record_index, begin_timestamp, m.key AS name, m.type AS kind, m.value AS content
    FROM logged_records, json_each(if(json_type(record) = 'OBJECT', record, NULL)) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY log_id, record_index, m.key)
),
members AS (
    SELECT begin_timestamp, name AS field_path, kind FROM outer_members
    UNION ALL
    SELECT begin_timestamp, name || '.' || m.key, m.type
    FROM outer_members, json_each(if(kind = 'OBJECT', content, NULL)) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY log_id, record_index, name, m.key)
)
SELECT field_path,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END
        AS json_type,
    count(*) AS occurrences, min(begin_timestamp) AS first_seen, max(begin_timestamp) AS last_seen
FROM members GROUP BY 1, 2
