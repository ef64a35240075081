SELECT table_schema, table_name, ifnull(row_count, 0) AS row_count,
       ((ifnull(bytes, 0)::HUGEINT * 100 + 524288) // 1048576 * 0.01)::DECIMAL(18, 2) AS size_mb,
       last_altered
FROM table_catalog
WHERE table_type = 'BASE TABLE' AND table_schema IN ('BRONZE', 'SILVER', 'GOLD')
