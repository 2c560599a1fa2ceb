-- The number in flight can only peak where a call begins or where an hour does.
WITH flights AS (
    SELECT epoch_us(begin_timestamp) AS began, epoch_us(end_timestamp) AS ended
    FROM request_log WHERE end_timestamp > begin_timestamp
),
instants AS (
    SELECT began AS instant FROM flights
    UNION SELECT unnest(range(began - began % 3600000000, ended, 3600000000)) FROM flights
)
SELECT make_timestamptz(instant - instant % 3600000000) AS hour_start, count(*) AS peak, make_timestamptz(instant)
    AS peak_at
FROM instants JOIN flights ON began <= instant AND instant < ended
GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak DESC, instant) = 1
