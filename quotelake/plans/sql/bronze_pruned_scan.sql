-- Live rows whose ingest hour lies in the first week of December 2025.
SELECT * FROM live_quotes
WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2025-12-01 00:00:00'
  AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2025-12-08 00:00:00'
