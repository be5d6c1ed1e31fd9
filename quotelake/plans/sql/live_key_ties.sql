-- Live keys returned by more than one request.
SELECT coin_id, "timestamp", count(*) AS n_rows, count(DISTINCT price) AS n_prices,
       count(DISTINCT market_cap) AS n_caps, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT (year, month, day, hour)) AS n_ingest_hours
FROM live_quotes GROUP BY coin_id, "timestamp" HAVING count(*) > 1
