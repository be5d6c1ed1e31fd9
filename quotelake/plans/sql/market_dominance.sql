-- Percent share of the total latest cap.
SELECT coin_id, market_cap, market_cap / NULLIF(sum(market_cap) OVER (), 0) * 100 AS share_pct
FROM latest
