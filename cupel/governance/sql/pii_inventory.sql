SELECT object_schema, object_name, column_name,
       count(*) OVER (PARTITION BY object_schema) AS schema_pii_columns
FROM tag_references
WHERE (object_database, domain, tag_name, tag_value) = ('RETAIL', 'COLUMN', 'PII', 'TRUE')
