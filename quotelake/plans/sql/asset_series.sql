-- Price and moving average of one asset in long form.
SELECT observed_at, 'price' AS metric, price AS usd FROM gold WHERE coin_id = '{asset}'
UNION ALL
SELECT observed_at, 'moving_avg_24h' AS metric, moving_avg_24h AS usd FROM gold WHERE coin_id = '{asset}'
