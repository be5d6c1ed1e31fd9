-- All gold rows numbered newest first, then by asset.
SELECT row_number() OVER (ORDER BY observed_at DESC, coin_id) AS row_no,
       coin_id, price, market_cap, observed_at, moving_avg_24h, pct_change_24h
FROM gold
