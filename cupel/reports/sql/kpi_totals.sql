SELECT (SELECT count(*) FROM dim_customers) AS total_customers, sum(order_total) AS total_revenue,
       count(*) AS total_orders, avg(order_total) AS avg_order_value,
       (SELECT count(*) FROM dim_products) AS total_products,
       sum(total_units)::BIGINT AS total_units_sold
FROM fact_sales
