-- Every value of every silver row, as text, with the row's own id.
SELECT model, record_id, column_name, doc ->> column_name AS value
FROM (
    SELECT 'stg_customers' AS model, customer_id AS record_id, to_json(t) AS doc
    FROM stg_customers t
    UNION ALL SELECT 'stg_orders', order_id, to_json(t) FROM stg_orders t
    UNION ALL SELECT 'stg_order_items', order_item_id, to_json(t) FROM stg_order_items t
    UNION ALL SELECT 'stg_products', product_id, to_json(t) FROM stg_products t
    UNION ALL SELECT 'stg_payments', payment_id, to_json(t) FROM stg_payments t
    UNION ALL SELECT 'stg_shipments', shipment_id, to_json(t) FROM stg_shipments t),
unnest(json_keys(doc)) names(column_name)
