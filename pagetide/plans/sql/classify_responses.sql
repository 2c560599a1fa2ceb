SELECT id, token_id, resp_status, outcome, outcome IN ('exception', 'throttled', 'http_error') AS is_failure FROM calls
