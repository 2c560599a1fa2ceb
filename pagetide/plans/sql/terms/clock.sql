-- The instant that jobs assume by default.
SELECT TIMESTAMPTZ '2024-02-01 00:00:00+00' AS now
