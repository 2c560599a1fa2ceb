WITH objects AS (SELECT text FROM json_objects),
verdicts AS (
    SELECT 'api_tokens' AS table_name, if(value <> '', 'valid', 'no_value') AS verdict FROM api_tokens
    UNION ALL
    SELECT 'issue_loading', CASE
        WHEN (comment_state IN ('TO_DO', 'DONE')) IS NOT TRUE THEN 'bad_state'
        WHEN count(*) OVER (PARTITION BY url) > 1 THEN 'repeated_url' ELSE 'valid' END
    FROM issue_loading
    UNION ALL
    SELECT 'object_queue', CASE
        WHEN state NOT IN ('unprocessed', 'to_process', 'processed') THEN 'bad_state'
        WHEN NOT (has_params AND has_headers) THEN 'bad_json'
        WHEN token_id NOT IN (SELECT id FROM api_tokens) THEN 'unknown_token'
        WHEN base_object_url NOT IN (SELECT url FROM issue_loading) THEN 'unknown_parent'
        WHEN execute_at IS NULL THEN 'no_slot' ELSE 'valid' END
    FROM requests
    UNION ALL
    SELECT 'object_history', CASE
        WHEN state NOT IN ('unprocessed', 'to_process', 'processed') THEN 'bad_state'
        WHEN (headers IN (FROM objects) AND params IN (FROM objects)) IS NOT TRUE THEN 'bad_json' ELSE 'valid' END
    FROM object_history
    UNION ALL
    SELECT 'request_log', CASE
        WHEN req_params IS NOT NULL AND req_params NOT IN (FROM objects) THEN 'bad_json'
        WHEN req_headers IS NOT NULL AND req_headers NOT IN (FROM objects) THEN 'bad_json'
        WHEN end_timestamp < begin_timestamp THEN 'ends_before_begin' ELSE 'valid' END
    FROM request_log
)
SELECT table_name, verdict, count(*) AS row_count FROM verdicts GROUP BY ALL
