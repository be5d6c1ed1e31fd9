-- Daily open, high, low, close per asset in local time (UTC+1), non-NULL prices only.
SELECT coin_id, CAST(observed_at + INTERVAL 1 HOUR AS DATE) AS day,
       arg_min(price, observed_at) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, observed_at) AS close, count(*) AS n_obs
FROM silver WHERE price IS NOT NULL
GROUP BY coin_id, CAST(observed_at + INTERVAL 1 HOUR AS DATE)
