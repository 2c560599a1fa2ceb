SELECT log_id, record_index, parent_url, comment_id, user_id, login, created_at, updated_at, body FROM logged_records
