WITH assigned AS (
    SELECT object_schema, object_name, unnest(names) AS column_name, 'PII' AS tag_name,
           'TRUE' AS tag_value
    FROM (VALUES
        ('BRONZE', 'CUSTOMERS', ['EMAIL', 'FIRST_NAME', 'LAST_NAME', 'PHONE']),
        ('SILVER', 'STG_CUSTOMERS', ['EMAIL', 'FIRST_NAME', 'LAST_NAME', 'PHONE']),
        ('GOLD', 'DIM_CUSTOMERS', ['EMAIL', 'FIRST_NAME', 'LAST_NAME'])
    ) personal(object_schema, object_name, names))
FROM assigned
UNION ALL
SELECT object_schema, object_name, column_name, tag_name, tag_value
FROM tag_references ANTI JOIN assigned USING (object_schema, object_name, column_name, tag_name)
WHERE object_database = 'RETAIL' AND domain = 'COLUMN'
