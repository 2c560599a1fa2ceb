-- The recorded replies, each with the first call that it no longer answers. record_count is set for good pages only.
SELECT *, lead(call_no, 1, 2147483647) OVER (PARTITION BY url, per_page, page ORDER BY call_no) AS next_call_no,
    CASE WHEN coalesce(error, '') = '' AND resp_status BETWEEN 1 AND 399
        AND json_type(TRY_CAST(resp_text AS JSON)) = 'ARRAY'
            THEN json_array_length(resp_text)::INTEGER END AS record_count
FROM api_replies
