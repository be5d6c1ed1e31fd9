-- Request ranges of every tracked asset for a one-year backfill.
SELECT t.coin_id, r.chunk_no,
       CAST(epoch(TIMESTAMP '{as_of}') AS BIGINT) - r.older * 86400 AS from_ts,
       CAST(epoch(TIMESTAMP '{as_of}') AS BIGINT) - r.newer * 86400 AS to_ts
FROM tracked_assets t
CROSS JOIN (VALUES (0, 90, 0), (1, 180, 90), (2, 270, 180), (3, 365, 270)) r(chunk_no, older, newer)
