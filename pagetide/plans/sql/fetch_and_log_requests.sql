-- open: guid
SELECT request_id, token_id, url, page, attempt, resp_status, resp_text, error FROM due_calls
