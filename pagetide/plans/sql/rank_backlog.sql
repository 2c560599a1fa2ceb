SELECT backlog_rank, base_object_url AS url, block_no FROM backlog
