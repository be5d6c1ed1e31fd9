-- Per tracked asset: observation span, count, and observations before listing.
SELECT t.coin_id, t.active, t.added_at, min(s.observed_at) AS first_observed_at,
       max(s.observed_at) AS last_observed_at, count(s.observed_at) AS n_obs,
       count(*) FILTER (WHERE s.observed_at < t.added_at) AS n_before_listing
FROM tracked_assets t LEFT JOIN silver s ON s.coin_id = t.coin_id
GROUP BY t.coin_id, t.active, t.added_at
