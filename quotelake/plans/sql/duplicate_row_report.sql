-- Rows, distinct rows and exact copies per bronze table.
SELECT 'live_quotes' AS table_name, (SELECT count(*) FROM live_quotes) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM live_quotes) d) AS n_distinct,
       (SELECT count(*) FROM live_quotes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM live_quotes) d) AS n_duplicates
UNION ALL
SELECT 'history_quotes', (SELECT count(*) FROM history_quotes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM history_quotes) d),
       (SELECT count(*) FROM history_quotes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM history_quotes) d)
