SELECT table_name, column_name,
       unnest(['NULL_COUNT', 'NULL_PCT', 'DISTINCT_COUNT']) AS metric,
       unnest([nulls::TEXT, share::DOUBLE::TEXT, different::TEXT]) AS metric_value
FROM (
    SELECT table_name, column_name, count(*) - count(value) AS nulls,
           (100 * nulls / count(*))::DECIMAL(28, 10)::DECIMAL(18, 2) AS share,
           count(DISTINCT [value]) AS different
    FROM bronze_cells GROUP BY table_name, column_name)
UNION ALL
SELECT table_name, '*', 'ROW_COUNT', (count(*) // count(DISTINCT column_name))::TEXT
FROM bronze_cells GROUP BY table_name
