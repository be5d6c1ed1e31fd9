-- Colour group of each asset's latest row.
SELECT coin_id, market_cap,
       CASE WHEN coin_id = '{asset}' THEN upper(substr('{asset}', 1, 1)) || lower(substr('{asset}', 2))
            ELSE 'Other Assets' END AS color_group
FROM latest
