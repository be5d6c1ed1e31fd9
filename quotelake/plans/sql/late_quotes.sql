-- Per asset, quotes landed more than two hours after their quote time.
SELECT coin_id, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       max(lag) FILTER (WHERE late) AS max_lag_seconds
FROM (
    SELECT coin_id,
           CAST(epoch(make_timestamp(year, month, day, hour, 0, 0)) AS BIGINT) - "timestamp" AS lag,
           "timestamp" <> 0
             AND CAST(epoch(make_timestamp(year, month, day, hour, 0, 0)) AS BIGINT) - "timestamp" > 7200 AS late
    FROM live_quotes
) q GROUP BY coin_id
