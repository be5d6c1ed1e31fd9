-- One asset's gold rows numbered oldest first.
SELECT row_number() OVER (ORDER BY observed_at) AS row_no,
       coin_id, price, market_cap, observed_at, moving_avg_24h, pct_change_24h
FROM gold WHERE coin_id = '{asset}'
