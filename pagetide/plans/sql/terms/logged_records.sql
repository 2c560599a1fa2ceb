-- The records of all good pages in the log.
SELECT id AS log_id, parent_url, repository, begin_timestamp, r.* EXCLUDE (resp_text)
FROM calls JOIN body_records r USING (resp_text)
WHERE record_count IS NOT NULL
