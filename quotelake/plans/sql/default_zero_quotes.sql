-- Per asset, live rows holding default zeros.
SELECT coin_id, count(*) AS n_rows,
       count(*) FILTER (WHERE price = 0) AS zero_price,
       count(*) FILTER (WHERE market_cap = 0) AS zero_cap,
       count(*) FILTER (WHERE total_volume = 0) AS zero_volume,
       count(*) FILTER (WHERE "timestamp" = 0) AS zero_time
FROM live_quotes GROUP BY coin_id
