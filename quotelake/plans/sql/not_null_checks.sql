-- The five not-null checks on silver and gold.
SELECT model, column_name, failures, failures = 0 AS passed FROM (
    SELECT 'silver' AS model, 'coin_id' AS column_name, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM silver
    UNION ALL SELECT 'silver', 'price', count(*) FILTER (WHERE price IS NULL) FROM silver
    UNION ALL SELECT 'silver', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM silver
    UNION ALL SELECT 'gold', 'coin_id', count(*) FILTER (WHERE coin_id IS NULL) FROM gold
    UNION ALL SELECT 'gold', 'moving_avg_24h', count(*) FILTER (WHERE moving_avg_24h IS NULL) FROM gold
) c
