WITH taken AS (
    SELECT q.id AS request_id, headers, value
    FROM requests q JOIN api_tokens t ON t.id = token_id
    WHERE has_headers AND value IS NOT NULL
)
SELECT request_id, name AS header_name, sha256(decoded) AS value_sha256
FROM taken JOIN json_members ON text = headers
WHERE kind = 'VARCHAR' AND lower(name) <> 'authorization'
UNION ALL
SELECT request_id, 'Authorization', sha256('token ' || value) FROM taken
