SELECT id, token_id, uuid AS batch, updated_at AS claimed_at,
    tail + to_milliseconds(720 * row_number() OVER (PARTITION BY token_id ORDER BY updated_at, id)) AS execute_at
FROM (SELECT *, greatest(now, max(execute_at) OVER (PARTITION BY token_id))
    AS tail FROM object_queue JOIN clock ON true)
WHERE (state = 'to_process' OR state = 'unprocessed' AND uuid IS NOT NULL)
    AND updated_at < now - INTERVAL 30 SECOND
    AND NOT EXISTS (SELECT 1 FROM fetch_results WHERE request_id = id AND end_timestamp >= updated_at)
