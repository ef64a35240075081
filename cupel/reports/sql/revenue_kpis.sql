SELECT sum(total_amount) AS total_revenue,
       nullif(count(DISTINCT (order_date, order_id)), 0) AS total_orders,
       nullif(count(DISTINCT (order_date, customer_id)), 0) AS unique_customers,
       (total_revenue / total_orders)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_order_value
FROM stg_orders
