-- Gold rows at least five percent away from their moving average.
SELECT coin_id, observed_at, price, moving_avg_24h, pct_change_24h,
       CASE WHEN pct_change_24h > 0 THEN 'up' ELSE 'down' END AS direction
FROM gold
WHERE pct_change_24h IS NOT NULL AND abs(pct_change_24h) >= 5
