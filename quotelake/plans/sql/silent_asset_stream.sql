-- Hours with a quote that are followed by 24 hours or more without one, as far as the newest hour of all assets tells.
WITH hours AS (SELECT DISTINCT coin_id, make_timestamp(year, month, day, hour, 0, 0) AS last_seen FROM live_quotes),
     following AS (SELECT *, lead(last_seen) OVER (PARTITION BY coin_id ORDER BY last_seen) AS again, max(last_seen) OVER () AS clock FROM hours)
SELECT coin_id, last_seen, last_seen + INTERVAL 24 HOUR AS alert_at
FROM following
WHERE coalesce(again, clock) >= last_seen + INTERVAL 24 HOUR
