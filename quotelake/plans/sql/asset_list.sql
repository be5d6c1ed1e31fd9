-- Asset picker: byte order, default 'bitcoin' if present, else the first.
SELECT coin_id,
       CAST(row_number() OVER (ORDER BY coin_id) AS INTEGER) AS position,
       CASE WHEN bool_or(coin_id = 'bitcoin') OVER () THEN coin_id = 'bitcoin'
            ELSE row_number() OVER (ORDER BY coin_id) = 1 END AS is_default
FROM (SELECT DISTINCT coin_id FROM gold WHERE coin_id IS NOT NULL) a
