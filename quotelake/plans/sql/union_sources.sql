-- Both standardized sources as one bag of rows.
SELECT coin_id, price, market_cap, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS observed_at, 'live' AS data_source FROM live_quotes
UNION ALL
SELECT coin_id, price_usd, market_cap, CAST("timestamp" AS TIMESTAMP), 'historical' FROM history_quotes
