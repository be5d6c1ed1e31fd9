-- Instants quoted by both sources whose winning market caps differ by more than 1%.
WITH l AS (
    SELECT coin_id, observed_at, market_cap AS cap FROM (
        SELECT coin_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS observed_at, market_cap,
               row_number() OVER (PARTITION BY coin_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp")
                                  ORDER BY price DESC NULLS LAST, market_cap DESC NULLS LAST) AS rn
        FROM live_quotes) x WHERE rn = 1),
h AS (
    SELECT coin_id, observed_at, market_cap AS cap FROM (
        SELECT coin_id, CAST("timestamp" AS TIMESTAMP) AS observed_at, market_cap,
               row_number() OVER (PARTITION BY coin_id, "timestamp"
                                  ORDER BY price_usd DESC NULLS LAST, market_cap DESC NULLS LAST) AS rn
        FROM history_quotes) y WHERE rn = 1)
SELECT l.coin_id, l.observed_at, l.cap AS live_cap, h.cap AS history_cap,
       abs(l.cap - h.cap) AS abs_diff, abs(l.cap - h.cap) / NULLIF(abs(h.cap), 0) AS rel_diff
FROM l JOIN h ON l.coin_id = h.coin_id AND l.observed_at = h.observed_at
WHERE (l.cap IS NULL) <> (h.cap IS NULL)
   OR coalesce(abs(l.cap - h.cap) / NULLIF(abs(h.cap), 0) > 0.01, abs(l.cap - h.cap) > 0, false)
