SELECT model, column_name, value, count(*) AS occurrences
FROM silver_cells
WHERE column_name IN ('email', model[5:-2] || '_id') AND value NOTNULL
GROUP BY ALL HAVING occurrences > 1
