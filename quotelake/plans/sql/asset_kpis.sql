-- The selected asset's newest gold row.
SELECT coin_id, observed_at, price, pct_change_24h, market_cap FROM latest WHERE coin_id = '{asset}'
