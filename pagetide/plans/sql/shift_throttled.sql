WITH counted AS (
    SELECT token_id, count(DISTINCT log_id) FILTER (resp_status IN (403, 429) AND coalesce(error, '') = '') AS throttles
    FROM object_queue LEFT JOIN fetch_results ON request_id = id
    GROUP BY token_id
)
SELECT id, token_id, throttles, execute_at + to_seconds(7 * throttles) AS execute_at
FROM object_queue JOIN counted USING (token_id)
