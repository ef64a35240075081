SELECT segment, loyalty_tier, customer_count, avg_spend, avg_orders FROM segment_loyalty
