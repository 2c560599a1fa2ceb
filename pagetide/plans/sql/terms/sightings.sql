-- The logged records that are comments, numbered per comment.
SELECT *,
    row_number() OVER (PARTITION BY parent_url, comment_id ORDER BY begin_timestamp, log_id, record_index)
        AS sighting_no,
    sighting_no = count(*) OVER (PARTITION BY parent_url, comment_id) AS is_latest,
    min(begin_timestamp) OVER (PARTITION BY parent_url, comment_id) AS first_seen
FROM logged_records
WHERE comment_id IS NOT NULL
