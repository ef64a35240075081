-- Every value of every bronze row, as text.
SELECT table_name, upper(name) AS column_name, doc ->> name AS value
FROM (
    SELECT 'CUSTOMERS' AS table_name, to_json(t) AS doc FROM bronze_customers t
    UNION ALL SELECT 'ORDERS', to_json(t) FROM bronze_orders t
    UNION ALL SELECT 'ORDER_ITEMS', to_json(t) FROM bronze_order_items t
    UNION ALL SELECT 'PRODUCTS', to_json(t) FROM bronze_products t
    UNION ALL SELECT 'PAYMENTS', to_json(t) FROM bronze_payments t
    UNION ALL SELECT 'SHIPMENTS', to_json(t) FROM bronze_shipments t),
unnest(json_keys(doc)) names(name)
