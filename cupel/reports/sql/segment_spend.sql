SELECT segment, sum(total_spend) AS total_spend, sum(customer_count)::BIGINT AS customer_count
FROM segment_loyalty GROUP BY ALL
