-- Stored silver after merging both sources equals silver.
SELECT * FROM silver
