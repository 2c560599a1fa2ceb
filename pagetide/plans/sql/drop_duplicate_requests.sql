WITH sent_headers AS (
    SELECT text, list_sort(list([lower(name), decoded])) AS sent
    FROM json_members WHERE kind = 'VARCHAR' AND lower(name) <> 'authorization' GROUP BY text
),
rendered AS (
    SELECT q.*, sent, url || coalesce(if(contains(url, '?'), '&', '?') || query, '') AS full_url,
        state = 'unprocessed' AND uuid IS NULL AS claimable,
        (claimable OR state = 'to_process') AND value IS NOT NULL AND execute_at >= now - INTERVAL 120 SECOND AS alive
    FROM requests q
    JOIN clock ON true
    LEFT JOIN api_tokens t ON t.id = token_id
    LEFT JOIN sent_headers ON text = headers
    WHERE has_params AND has_headers
)
SELECT id, token_id, full_url, first_value(id) OVER same_call AS kept_id
FROM rendered
WINDOW same_call AS (PARTITION BY full_url, sent ORDER BY alive IS NOT TRUE, claimable, execute_at NULLS LAST, id)
QUALIFY claimable AND id <> kept_id
