WITH latest AS (SELECT * FROM log_amendments QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY seq DESC) = 1)
SELECT id,
    if(seq IS NULL, l.req_params, nullif(nullif(a.req_params, ''), '{}')) AS req_params,
    sha256(if(seq IS NULL, l.req_headers, nullif(nullif(a.req_headers, ''), '{}'))) AS headers_sha256,
    seq IS NOT NULL AS amended
FROM request_log l LEFT JOIN latest a ON log_id = id
