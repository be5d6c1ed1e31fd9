-- Instants quoted by both sources, with the two winning prices and their gap.
WITH l AS (
    SELECT coin_id, observed_at, price FROM (
        SELECT coin_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS observed_at, price,
               row_number() OVER (PARTITION BY coin_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp")
                                  ORDER BY price DESC NULLS LAST, market_cap DESC NULLS LAST) AS rn
        FROM live_quotes) x WHERE rn = 1),
h AS (
    SELECT coin_id, observed_at, price FROM (
        SELECT coin_id, CAST("timestamp" AS TIMESTAMP) AS observed_at, price_usd AS price,
               row_number() OVER (PARTITION BY coin_id, "timestamp"
                                  ORDER BY price_usd DESC NULLS LAST, market_cap DESC NULLS LAST) AS rn
        FROM history_quotes) y WHERE rn = 1)
SELECT l.coin_id, l.observed_at, l.price AS live_price, h.price AS history_price,
       abs(l.price - h.price) AS abs_diff,
       abs(l.price - h.price) / NULLIF(abs(h.price), 0) AS rel_diff
FROM l JOIN h ON l.coin_id = h.coin_id AND l.observed_at = h.observed_at
