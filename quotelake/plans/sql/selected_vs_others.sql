-- Selected asset's latest cap against all others combined; empty sides are 0.
SELECT upper(substr('{asset}', 1, 1)) || lower(substr('{asset}', 2)) AS category,
       coalesce(sum(market_cap) FILTER (WHERE coin_id = '{asset}'), 0) AS value
FROM latest
UNION ALL
SELECT 'Others Combined' AS category,
       coalesce(sum(market_cap) FILTER (WHERE coin_id IS DISTINCT FROM '{asset}'), 0) AS value
FROM latest
