-- Ten assets furthest from their moving average.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY abs(pct_change_24h) DESC, coin_id) AS INTEGER) AS dev_rank,
           coin_id, observed_at, pct_change_24h
    FROM latest WHERE pct_change_24h IS NOT NULL
) t WHERE dev_rank <= 10
