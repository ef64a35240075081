SELECT *, if(bronze_rows = silver_rows AND silver_rows = gold_rows, 'Yes', 'No') AS counts_match
FROM (VALUES
    ('CUSTOMERS', (SELECT count(*) FROM bronze_customers), (SELECT count(*) FROM stg_customers),
        (SELECT count(*) FROM dim_customers)),
    ('PRODUCTS', (SELECT count(*) FROM bronze_products), (SELECT count(*) FROM stg_products),
        (SELECT count(*) FROM dim_products)),
    ('ORDERS', (SELECT count(*) FROM bronze_orders), (SELECT count(*) FROM stg_orders),
        (SELECT count(*) FROM fact_sales))
) entities(entity, bronze_rows, silver_rows, gold_rows)
