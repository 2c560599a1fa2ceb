SELECT id AS request_id, record_index, page, per_page, comment_id, login
FROM next_calls JOIN body_records USING (resp_text)
WHERE state = 'unprocessed' AND has_params AND record_count IS NOT NULL AND comment_id IS NOT NULL
