SELECT *
FROM (
    SELECT order_date AS revenue_date, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers, sum(total_amount) AS gross_revenue,
           avg(total_amount) AS avg_order_value, min(total_amount) AS min_order_value,
           max(total_amount) AS max_order_value,
           count(*) FILTER (is_high_value) AS high_value_orders,
           count(*) FILTER (is_weekend_order) AS weekend_orders,
           ifnull(sum(total_amount) FILTER (status = 'COMPLETED'), 0) AS completed_revenue,
           ifnull(sum(total_amount) FILTER (status = 'CANCELLED'), 0) AS cancelled_revenue,
           ifnull(sum(total_amount) FILTER (status = 'RETURNED'), 0) AS returned_revenue,
           gross_revenue - cancelled_revenue - returned_revenue AS net_revenue,
           count(DISTINCT order_id) FILTER (channel = 'web') AS web_orders,
           count(DISTINCT order_id) FILTER (channel = 'mobile') AS mobile_orders,
           count(DISTINCT order_id) FILTER (channel = 'in-store') AS instore_orders,
           count(DISTINCT order_id) FILTER (channel = 'phone') AS phone_orders
    FROM stg_orders GROUP BY order_date) headers,
LATERAL (
    SELECT ifnull(sum(quantity), 0)::BIGINT AS total_units_sold,
           ifnull(sum(discount), 0) AS total_discount,
           ifnull(sum(line_total), 0) AS total_line_revenue,
           ifnull(sum(item_margin), 0) AS total_item_margin,
           count(DISTINCT product_id) AS unique_products_sold
    FROM stg_orders JOIN stg_order_items USING (order_id) WHERE order_date = revenue_date) lines
