-- Live and history silver rows of one asset within the same second.
SELECT l.coin_id, l.observed_at AS live_observed_at, h.observed_at AS history_observed_at,
       l.price AS live_price, h.price AS history_price
FROM silver l JOIN silver h
  ON l.coin_id = h.coin_id AND date_trunc('second', h.observed_at) = l.observed_at
 AND h.observed_at <> l.observed_at
WHERE l.data_source = 'live' AND h.data_source = 'historical'
