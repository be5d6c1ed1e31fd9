-- Silver rows.
SELECT * FROM silver
