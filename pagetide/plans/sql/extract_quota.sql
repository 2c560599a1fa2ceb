SELECT id, token_id, remaining, remaining <= 0 AS exhausted FROM calls
