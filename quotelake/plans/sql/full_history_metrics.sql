-- Gold metrics for every silver row, no time cut.
SELECT * FROM metrics
