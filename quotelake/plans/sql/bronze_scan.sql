-- Every landed live row, read back from both folder layouts.
SELECT * FROM live_quotes
