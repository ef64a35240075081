SELECT (SELECT count(DISTINCT object_name) FROM tag_references
        WHERE object_database = 'RETAIL' AND domain = 'TABLE') AS tagged_tables,
       (SELECT count(*) FROM table_inventory) AS total_tables,
       (SELECT count(*) FROM pii_inventory) AS pii_columns,
       count(*) AS metric_bindings,
       count(*) FILTER (schedule_status = 'STARTED') AS started_bindings,
       (SELECT count(*) FROM detect_anomalies) AS anomalies
FROM metric_inventory
