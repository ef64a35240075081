SELECT payment_outcome, count(*) AS order_count, sum(total_amount_completed) AS total_completed,
       sum(total_amount_refunded) AS total_refunded, sum(total_amount_failed) AS total_failed,
       avg(payment_success_rate) AS avg_success_rate,
       avg(total_amount_completed)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_amount
FROM fact_payment_summary GROUP BY ALL
