-- Tracked assets with no observation in the 24 hours before the report time.
SELECT t.coin_id, t.active, s.last_observed_at,
       (epoch_us(TIMESTAMP '{as_of}') - epoch_us(s.last_observed_at)) / 3600000000.0 AS hours_silent
FROM tracked_assets t
LEFT JOIN (SELECT coin_id, max(observed_at) AS last_observed_at FROM silver GROUP BY coin_id) s
  ON s.coin_id = t.coin_id
WHERE s.last_observed_at IS NULL OR s.last_observed_at < TIMESTAMP '{as_of}' - INTERVAL 24 HOUR
