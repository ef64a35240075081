SELECT sum(total_completed) AS total_completed, sum(total_refunded) AS total_refunded,
       sum(total_failed) AS total_failed, (FROM payment_success_rate) AS order_success_rate,
       avg(avg_success_rate) AS outcome_success_rate
FROM payment_outcomes
