-- The members of those objects, the last of a repeated name only, with their decoded and integer values.
SELECT text, member.key AS name, member.id AS place, member.type AS kind, member.value ->> '$' AS decoded,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(decoded, '-?[0-9]+')
        THEN TRY_CAST(decoded AS BIGINT) END AS number
FROM json_objects, json_each(text::JSON) AS member
QUALIFY place = max(place) OVER (PARTITION BY text, name)
