SELECT shipment_id, order_id, customer_id, segment AS customer_segment, state AS customer_state,
       channel AS order_channel, total_amount AS order_value,
       is_high_value AS is_high_value_order, order_date, ship_date, delivery_date, carrier,
       s.status AS shipment_status, tracking_number, delivery_days, is_delayed, is_delivered,
       shipping_speed, (ship_date::DATE - order_date)::INT AS days_order_to_ship,
       (delivery_date::DATE - order_date)::INT AS days_order_to_delivery,
       date_trunc('month', ship_date)::TIMESTAMP AS ship_month, year(ship_date)::INT AS ship_year
FROM stg_shipments s JOIN stg_orders USING (order_id) LEFT JOIN stg_customers USING (customer_id)
