WITH readings AS (
    SELECT token_id, remaining, reset FROM calls
    WHERE outcome <> 'open' AND remaining IS NOT NULL AND reset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY end_timestamp DESC, id DESC) = 1
)
SELECT id, token_id, row_number() OVER (PARTITION BY token_id ORDER BY execute_at, id) AS queue_position,
    remaining, to_timestamp(reset) AS not_before
FROM object_queue JOIN readings USING (token_id) JOIN clock ON reset > epoch(now) AND reset <= epoch(now) + 3600
WHERE state = 'unprocessed' AND epoch(execute_at) < reset
QUALIFY queue_position > remaining
