WITH objects AS (
    SELECT name,
           CASE WHEN name ^@ 'STG_' THEN 2 WHEN name ^@ 'DIM_' OR name ^@ 'FACT_' THEN 3
                ELSE 1 END AS level,
           ['BRONZE', 'SILVER', 'GOLD'][level] AS layer,
           ifnull(nullif(regexp_extract(name, 'CUSTOMER|PAYMENT|PRODUCT|SHIPMENT'), ''), 'ORDER')
               AS subject,
           CASE WHEN subject IN ('CUSTOMER', 'PAYMENT') OR name = 'FACT_SALES' THEN 'CONFIDENTIAL'
                WHEN name = 'DIM_DATES' THEN 'PUBLIC' ELSE 'INTERNAL' END AS class
    FROM (
        SELECT unnest([upper(feed), 'STG_' || upper(feed)]) AS name FROM feed_patterns
        UNION ALL
        SELECT unnest(['DIM_CUSTOMERS', 'DIM_PRODUCTS', 'DIM_DATES', 'FACT_SALES',
                       'FACT_DAILY_REVENUE', 'FACT_PAYMENT_SUMMARY',
                       'FACT_SHIPMENT_PERFORMANCE']))),
assigned AS (
    SELECT layer AS object_schema, name AS object_name,
           unnest(['PIPELINE_LAYER', 'QUALITY_TIER', 'DATA_DOMAIN', 'DATA_CLASSIFICATION'])
               AS tag_name,
           unnest([layer, ['RAW', 'VALIDATED', 'CERTIFIED'][level], subject, class]) AS tag_value
    FROM objects)
FROM assigned
UNION ALL
SELECT object_schema, object_name, tag_name, tag_value
FROM tag_references ANTI JOIN assigned USING (object_schema, object_name, tag_name)
WHERE object_database = 'RETAIL' AND domain = 'TABLE'
