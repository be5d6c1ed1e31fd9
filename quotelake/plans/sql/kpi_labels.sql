-- Display labels of every asset's latest row.
SELECT coin_id,
       upper(substr(coin_id, 1, 1)) || lower(substr(coin_id, 2)) AS name_label,
       '$' || format('{{:,.2f}}', price) AS price_label,
       CASE WHEN pct_change_24h IS NULL THEN 'nan' ELSE format('{{:.2f}}', pct_change_24h) END
           || '% (24h)' AS change_label,
       CASE WHEN market_cap > 0 AND NOT isnan(market_cap) THEN '$' || format('{{:,.0f}}', market_cap)
            ELSE 'N/A' END AS cap_label
FROM latest
