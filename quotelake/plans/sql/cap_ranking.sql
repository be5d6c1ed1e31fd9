-- Latest caps ranked, in billions with a one-decimal label.
SELECT coin_id,
       CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_id) AS INTEGER) AS cap_rank,
       market_cap,
       market_cap / 1e9 AS market_cap_billions,
       format('{{:,.1f}}', market_cap / 1e9) || 'B' AS cap_label
FROM latest
