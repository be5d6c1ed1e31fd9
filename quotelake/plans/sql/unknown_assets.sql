-- Ids in bronze or payloads that are not on the watch list.
SELECT source, coin_id, count(*) AS n_rows FROM (
    SELECT 'live_quotes' AS source, coin_id FROM live_quotes
    UNION ALL SELECT 'history_quotes', coin_id FROM history_quotes
    UNION ALL SELECT 'history_payloads', coin_id FROM history_payloads
) s
WHERE coin_id IS NOT NULL AND coin_id NOT IN (SELECT coin_id FROM tracked_assets WHERE coin_id IS NOT NULL)
GROUP BY source, coin_id
