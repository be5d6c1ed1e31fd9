-- Composition panel: latest cap, share, rank and selection flag.
SELECT coin_id, observed_at, market_cap,
       market_cap / NULLIF(sum(market_cap) OVER (), 0) * 100 AS share_pct,
       CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_id) AS INTEGER) AS cap_rank,
       coalesce(coin_id = '{asset}', false) AS is_selected
FROM latest
