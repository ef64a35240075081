SELECT segment, sum(customer_count)::BIGINT AS customer_count,
       sum(total_orders)::BIGINT AS total_orders, sum(total_spend) AS total_spend,
       avg(avg_aov) AS avg_aov, avg(avg_cancel_rate) AS avg_cancel_rate
FROM segment_loyalty WHERE segment NOTNULL GROUP BY ALL
