SELECT order_id, customer_id, order_date, status, channel, total_amount,
       (order_id IN (SELECT order_id FROM net_order_changes)) IS TRUE AS was_changed
FROM stg_orders
