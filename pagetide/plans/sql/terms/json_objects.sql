-- Every stored params or headers text that is a JSON object.
SELECT text
FROM (
    SELECT unnest([params, headers]) AS text FROM object_queue
    UNION SELECT unnest([params, headers]) FROM object_history
    UNION SELECT unnest([req_params, req_headers, resp_headers]) FROM request_log
)
WHERE json_type(TRY_CAST(text AS JSON)) = 'OBJECT'
