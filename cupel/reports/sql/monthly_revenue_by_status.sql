SELECT date_trunc('month', order_date)::DATE AS order_month, status, sum(total_amount) AS revenue
FROM stg_orders GROUP BY ALL
