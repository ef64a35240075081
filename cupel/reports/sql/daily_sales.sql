SELECT order_date AS revenue_date, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(order_total) AS gross_revenue,
       sum(amount_paid) - sum(amount_refunded) AS net_revenue,
       gross_revenue / total_orders AS avg_order_value,
       ifnull(sum(order_total) FILTER (order_status = 'COMPLETED'), 0) AS completed_revenue,
       ifnull(sum(order_total) FILTER (order_status = 'CANCELLED'), 0) AS cancelled_revenue,
       ifnull(sum(order_total) FILTER (order_status = 'RETURNED'), 0) AS returned_revenue,
       count(*) FILTER (channel = 'web') AS web_orders,
       count(*) FILTER (channel = 'mobile') AS mobile_orders,
       count(*) FILTER (channel = 'in-store') AS instore_orders,
       count(*) FILTER (channel = 'phone') AS phone_orders,
       sum(total_units)::BIGINT AS total_units_sold, sum(total_discount) AS total_discount
FROM fact_sales GROUP BY order_date
