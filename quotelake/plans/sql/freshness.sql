-- Latest gold time and its 12-hour caption.
SELECT max(observed_at) AS latest_observed_at,
       strftime(max(observed_at), '%Y-%m-%d %I:%M %p') || ' WAT' AS label
FROM gold
