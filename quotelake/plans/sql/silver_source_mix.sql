-- Per asset: bronze rows per source, silver winners per source, shared instants.
WITH l AS (SELECT coin_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS observed_at FROM live_quotes),
     h AS (SELECT coin_id, CAST("timestamp" AS TIMESTAMP) AS observed_at FROM history_quotes),
     ids AS (SELECT coin_id FROM l UNION SELECT coin_id FROM h)
SELECT ids.coin_id,
       coalesce((SELECT count(*) FROM l WHERE l.coin_id = ids.coin_id), 0) AS live_rows,
       coalesce((SELECT count(*) FROM h WHERE h.coin_id = ids.coin_id), 0) AS history_rows,
       coalesce((SELECT count(*) FROM silver s WHERE s.coin_id = ids.coin_id AND s.data_source = 'live'), 0) AS silver_live,
       coalesce((SELECT count(*) FROM silver s WHERE s.coin_id = ids.coin_id AND s.data_source = 'historical'), 0) AS silver_history,
       coalesce((SELECT count(*) FROM (SELECT DISTINCT observed_at FROM l WHERE l.coin_id = ids.coin_id
                                       INTERSECT SELECT DISTINCT observed_at FROM h WHERE h.coin_id = ids.coin_id) x), 0) AS shared_keys
FROM ids
