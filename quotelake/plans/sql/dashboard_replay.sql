-- For each day end of the final week: gold rebuilt from the silver rows known
-- then, and each asset's newest row of it.
SELECT as_of, coin_id, observed_at, price, market_cap, moving_avg_24h, pct_change_24h
FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, coin_id ORDER BY observed_at DESC) AS rn
    FROM (
        SELECT as_of, coin_id, price, market_cap, observed_at, moving_avg_24h,
               (price - moving_avg_24h) / NULLIF(moving_avg_24h, 0) * 100 AS pct_change_24h
        FROM (
            SELECT a.as_of, s.coin_id, s.price, s.market_cap,
                   s.observed_at + INTERVAL 1 HOUR AS observed_at,
                   avg(s.price) OVER (PARTITION BY a.as_of, s.coin_id ORDER BY s.observed_at
                                      ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS moving_avg_24h
            FROM silver s
            JOIN (SELECT unnest(generate_series(TIMESTAMP '2025-12-25 00:00:00', TIMESTAMP '{as_of}',
                                                INTERVAL 1 DAY)) AS as_of) a
              ON s.observed_at < a.as_of
        ) m
        WHERE observed_at >= as_of - INTERVAL 7 DAY
    ) g
) r
WHERE rn = 1
