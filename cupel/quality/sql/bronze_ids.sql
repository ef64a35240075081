-- The own id of every bronze row.
SELECT 'customers' AS feed, customer_id AS id FROM bronze_customers
UNION ALL SELECT 'orders', order_id FROM bronze_orders
UNION ALL SELECT 'order_items', order_item_id FROM bronze_order_items
UNION ALL SELECT 'products', product_id FROM bronze_products
UNION ALL SELECT 'payments', payment_id FROM bronze_payments
UNION ALL SELECT 'shipments', shipment_id FROM bronze_shipments
