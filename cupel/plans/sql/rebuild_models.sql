SELECT if(prefix(model, 'stg_'), 'silver', 'gold') AS layer, model, count(*) AS row_count,
       count(DISTINCT id) AS distinct_keys
FROM (
    SELECT 'stg_customers' AS model, customer_id::TEXT AS id FROM stg_customers
    UNION ALL SELECT 'stg_orders', order_id FROM stg_orders
    UNION ALL SELECT 'stg_order_items', order_item_id FROM stg_order_items
    UNION ALL SELECT 'stg_products', product_id FROM stg_products
    UNION ALL SELECT 'stg_payments', payment_id FROM stg_payments
    UNION ALL SELECT 'stg_shipments', shipment_id FROM stg_shipments
    UNION ALL SELECT 'dim_customers', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_products', product_id FROM dim_products
    UNION ALL SELECT 'dim_dates', date_key FROM dim_dates
    UNION ALL SELECT 'fact_sales', order_id FROM fact_sales
    UNION ALL SELECT 'fact_daily_revenue', revenue_date FROM fact_daily_revenue
    UNION ALL SELECT 'fact_payment_summary', order_id FROM fact_payment_summary
    UNION ALL SELECT 'fact_shipment_performance', shipment_id FROM fact_shipment_performance)
GROUP BY model
