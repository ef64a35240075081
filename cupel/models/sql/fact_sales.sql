SELECT o.order_id, o.customer_id, full_name AS customer_name, segment AS customer_segment,
       state AS customer_state, is_active AS is_active_customer, order_date,
       status AS order_status, channel, total_amount AS order_total, is_high_value,
       is_weekend_order, order_day_of_week, lines.*, cash.*,
       amount_paid - amount_refunded AS net_revenue, net_revenue > 0 AS is_profitable, parcels.*,
       (first_ship_date::DATE - order_date)::INT AS days_to_ship,
       (last_delivery_date::DATE - order_date)::INT AS days_to_deliver,
       count(DISTINCT o.order_id) OVER (PARTITION BY o.customer_id) > 1 AS is_repeat_customer,
       date_trunc('month', order_date)::DATE AS order_month,
       date_trunc('quarter', order_date)::DATE AS order_quarter,
       year(order_date)::INT AS order_year
FROM stg_orders o LEFT JOIN stg_customers USING (customer_id),
LATERAL (
    SELECT count(*) AS line_item_count, ifnull(sum(quantity), 0)::BIGINT AS total_units,
           ifnull(sum(line_total), 0) AS items_total, ifnull(sum(discount), 0) AS total_discount,
           ifnull(sum(item_margin), 0) AS total_item_margin,
           count(DISTINCT product_id) AS unique_products,
           ifnull(avg(discount_pct), 0) AS avg_discount_pct,
           count(*) FILTER (is_discounted) AS discounted_line_items
    FROM stg_order_items i WHERE i.order_id = o.order_id) lines,
LATERAL (
    SELECT count(*) AS payment_count,
           ifnull(sum(amount) FILTER (p.status = 'COMPLETED'), 0) AS amount_paid,
           ifnull(sum(amount) FILTER (p.status = 'REFUNDED'), 0) AS amount_refunded,
           ifnull(sum(amount) FILTER (p.status = 'FAILED'), 0) AS amount_failed,
           array_to_string(list_sort(list_distinct(list(payment_method))), ', ')
               AS payment_methods,
           array_to_string(list_sort(list_distinct(list(payment_method_group))), ', ')
               AS payment_method_groups
    FROM stg_payments p WHERE p.order_id = o.order_id) cash,
LATERAL (
    SELECT min(ship_date) AS first_ship_date, max(delivery_date) AS last_delivery_date,
           max(s.status) AS shipment_status, avg(delivery_days) AS avg_delivery_days,
           count(*) FILTER (is_delayed) > 0 AS has_delayed_shipment,
           max(shipping_speed) AS slowest_shipping_speed
    FROM stg_shipments s WHERE s.order_id = o.order_id) parcels
