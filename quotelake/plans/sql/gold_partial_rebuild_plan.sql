-- Assets and months whose silver or gold rows change when the late live quotes arrive.
WITH quotes AS (
    SELECT coin_id, price, market_cap, make_timestamp("timestamp" * 1000000) AS observed_at, 1 AS is_live,
           "timestamp" <> 0
             AND epoch(make_timestamp(year, month, day, hour, 0, 0)) - "timestamp" > 7200 AS late
    FROM live_quotes
    UNION ALL
    SELECT coin_id, price_usd, market_cap, "timestamp", 0, false FROM history_quotes
), after_batch AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY coin_id, observed_at
                               ORDER BY is_live DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST) = 1
), before_batch AS (
    SELECT * FROM quotes WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY coin_id, observed_at
                               ORDER BY is_live DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST) = 1
), compared AS (
    SELECT a.coin_id, a.observed_at,
           b.is_live IS NULL OR a.price IS DISTINCT FROM b.price AS new_price,
           b.is_live IS NULL OR a.market_cap IS DISTINCT FROM b.market_cap AS new_cap,
           a.is_live IS DISTINCT FROM b.is_live AS new_source
    FROM after_batch a LEFT JOIN before_batch b
      ON a.coin_id IS NOT DISTINCT FROM b.coin_id AND a.observed_at IS NOT DISTINCT FROM b.observed_at
), averaged AS (
    SELECT coin_id, observed_at + INTERVAL 1 HOUR AS observed_at,
           new_cap OR bool_or(new_price) OVER (PARTITION BY coin_id ORDER BY observed_at
                                               ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS changed
    FROM compared
), both_layers AS (
    SELECT 'silver' AS layer, coin_id, observed_at, new_price OR new_cap OR new_source AS changed FROM compared
    UNION ALL
    SELECT 'gold', coin_id, observed_at, changed FROM averaged
    WHERE observed_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
)
SELECT layer, coin_id, CAST(date_trunc('month', observed_at) AS DATE) AS month,
       count(*) FILTER (WHERE changed) AS n_changed, count(*) AS n_rows
FROM both_layers GROUP BY ALL HAVING n_changed > 0
