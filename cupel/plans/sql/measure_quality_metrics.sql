WITH figures AS (
    SELECT table_schema, upper(table_name) AS table_name, upper(column_name) AS column_name,
           count(*) AS n, count(value) AS filled, count(DISTINCT value) AS different,
           count(*) FILTER (prefix(value, '-')) AS negative
    FROM (
        SELECT 'BRONZE' AS table_schema, * FROM bronze_cells
        UNION ALL SELECT 'SILVER', model, column_name, value FROM silver_cells
        UNION ALL SELECT 'GOLD', * FROM gold_cells)
    GROUP BY ALL),
named AS (
    SELECT *, lower(table_name || '.' || column_name) AS name, name IN (
        'orders.order_id', 'products.product_id', 'fact_sales.order_id', 'dim_dates.date_key',
        'fact_shipment_performance.shipment_id', 'fact_payment_summary.order_id',
        'fact_daily_revenue.revenue_date') AS all_three
    FROM figures)
SELECT table_schema, table_name, 'NULL_COUNT' AS metric_name, column_name AS argument_names,
       n - filled AS value
FROM named
WHERE all_three OR name IN (
    'customers.email', 'stg_customers.customer_id', 'order_items.order_id', 'payments.order_id',
    'shipments.order_id', 'stg_orders.order_id')
UNION ALL SELECT table_schema, table_name, 'DUPLICATE_COUNT', column_name, filled - different
FROM named WHERE all_three OR name IN ('customers.customer_id', 'stg_orders.order_id')
UNION ALL SELECT table_schema, table_name, 'ROW_COUNT', '', n
FROM named
WHERE all_three OR name IN ('customers.email', 'dim_customers.email', 'dim_products.product_id')
UNION ALL SELECT table_schema, table_name, 'DMF_POSITIVE_AMOUNTS', column_name, negative
FROM named WHERE column_name = 'TOTAL_AMOUNT'
UNION ALL
SELECT 'BRONZE', 'ORDERS', 'DMF_ORDERS_CUSTOMER_FK', 'CUSTOMER_ID, ORDER_ID', count(customer_id)
FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id)
