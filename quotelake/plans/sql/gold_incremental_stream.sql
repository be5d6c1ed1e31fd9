-- Gold kept current from the live stream equals gold.
SELECT * FROM gold
