SELECT 'issue_loading' AS table_name, count(*) AS row_count FROM issue_loading
UNION ALL SELECT 'object_queue', count(*) FROM object_queue
UNION ALL SELECT 'object_history', count(*) FROM object_history
UNION ALL SELECT 'request_log', count(*) FROM request_log
