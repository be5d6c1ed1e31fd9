-- Gold: the metrics rows of the last seven days before the report time.
SELECT * FROM metrics
WHERE observed_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
