SELECT loyalty_tier, count(*) AS customer_count FROM dim_customers GROUP BY ALL
