-- Size and quote-time spread of every ingest-hour partition.
SELECT year, month, day, hour, count(*) AS n_rows, count(DISTINCT coin_id) AS n_assets,
       min("timestamp") FILTER (WHERE "timestamp" <> 0) AS min_quote_ts,
       max("timestamp") FILTER (WHERE "timestamp" <> 0) AS max_quote_ts
FROM live_quotes GROUP BY year, month, day, hour
