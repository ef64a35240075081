SELECT segment, loyalty_tier, count(*) AS customer_count,
       sum(total_orders)::BIGINT AS total_orders, sum(lifetime_spend) AS total_spend,
       avg(avg_order_value) AS avg_aov, avg(cancellation_rate) AS avg_cancel_rate,
       avg(lifetime_spend)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_spend,
       avg(total_orders)::DECIMAL(28, 10)::DECIMAL(18, 1) AS avg_orders
FROM dim_customers GROUP BY ALL
