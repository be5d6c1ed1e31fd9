-- Gold rows for the report time.
SELECT * FROM gold
