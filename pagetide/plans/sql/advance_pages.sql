-- open: next_params
SELECT id, page, per_page, record_count, (record_count < per_page OR resp_status = 404) IS TRUE AS is_last,
    if(record_count IS NULL, page, page + 1) AS next_page
FROM calls WHERE outcome <> 'open'
