SELECT count(*) AS total_customers,
       avg(lifetime_spend)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_lifetime_spend,
       avg(avg_order_value)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_order_value
FROM dim_customers
