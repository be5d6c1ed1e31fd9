-- Consecutive observations of an asset more than two hours apart.
SELECT coin_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM (
    SELECT coin_id, lag(observed_at) OVER (PARTITION BY coin_id ORDER BY observed_at) AS gap_start,
           observed_at AS gap_end
    FROM silver WHERE observed_at >= TIMESTAMP '2025-01-01 00:00:00'
) g
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 2
