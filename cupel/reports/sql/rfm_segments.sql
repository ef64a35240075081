SELECT rfm_segment, count(*) AS customer_count, avg(recency_score) AS avg_r,
       avg(frequency_score) AS avg_f, avg(monetary_score) AS avg_m
FROM rfm_scores GROUP BY ALL
