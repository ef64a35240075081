SELECT table_schema, table_name, required AS tag_name,
       ifnull(min(t.tag_value), 'MISSING') AS tag_value,
       (ifnull(min(t.tag_value), 'MISSING') <> 'MISSING')::INT AS present
FROM (
    SELECT *, unnest(['PIPELINE_LAYER', 'DATA_CLASSIFICATION', 'DATA_DOMAIN', 'QUALITY_TIER'])
                  AS required
    FROM table_inventory)
LEFT JOIN tag_references t
    ON (object_database, domain, object_schema, object_name, t.tag_name)
     = ('RETAIL', 'TABLE', table_schema, table_name, required)
GROUP BY table_schema, table_name, required
