SELECT avg(payment_success_rate)::DECIMAL(28, 10)::DECIMAL(18, 1) AS success_rate
FROM fact_payment_summary
