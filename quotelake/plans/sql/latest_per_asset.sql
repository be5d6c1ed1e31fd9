-- Each asset's newest gold row.
SELECT * FROM latest
