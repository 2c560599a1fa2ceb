SELECT token_id, depth, tail, greatest(tail, now) + INTERVAL 720 MILLISECOND AS next_free_slot, underfilled,
    token_rank AS fill_rank, 150 * count(token_rank) OVER () AS fill_budget
FROM token_loads LEFT JOIN open_tokens USING (token_id) JOIN clock ON true
