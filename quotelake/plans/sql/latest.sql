-- Each asset's newest gold row.
SELECT coin_id, price, market_cap, observed_at, moving_avg_24h, pct_change_24h
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY observed_at DESC) AS rn FROM gold) g
WHERE rn = 1
