-- Day-over-day percent change of each asset's daily close (local time, UTC+1).
SELECT coin_id, day, close, prev_close,
       (close - prev_close) / NULLIF(prev_close, 0) * 100 AS return_pct
FROM (
    SELECT coin_id, day, close, lag(close) OVER (PARTITION BY coin_id ORDER BY day) AS prev_close
    FROM (
        SELECT coin_id, CAST(observed_at + INTERVAL 1 HOUR AS DATE) AS day,
               arg_max(price, observed_at) AS close
        FROM silver WHERE price IS NOT NULL
        GROUP BY coin_id, CAST(observed_at + INTERVAL 1 HOUR AS DATE)
    ) c
) r
