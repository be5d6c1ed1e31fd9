-- Candles of priced observations in local time (UTC+1).
SELECT coin_id, grain, date_trunc(grain, observed_at + INTERVAL 1 HOUR)::TIMESTAMP AS period_start,
       arg_min(price, observed_at) AS open, max(price) AS high, min(price) AS low, arg_max(price, observed_at) AS close, count(*) AS n_rows
FROM silver, (VALUES ('hour'), ('day'), ('week'), ('month')) grains(grain)
WHERE price > 0 AND isfinite(price) AND observed_at <> TIMESTAMP '1970-01-01'
GROUP BY ALL
