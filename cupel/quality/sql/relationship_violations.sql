SELECT 'stg_orders' AS model, 'customer_id' AS column_name, order_id AS record_id,
       customer_id AS missing_key
FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
UNION ALL SELECT 'stg_order_items', 'product_id', order_item_id, product_id
FROM stg_order_items ANTI JOIN stg_products USING (product_id) WHERE product_id NOTNULL
UNION ALL SELECT 'stg_order_items', 'order_id', order_item_id, order_id
FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
UNION ALL SELECT 'stg_payments', 'order_id', payment_id, order_id
FROM stg_payments ANTI JOIN stg_orders USING (order_id)
UNION ALL SELECT 'stg_shipments', 'order_id', shipment_id, order_id
FROM stg_shipments ANTI JOIN stg_orders USING (order_id)
