SELECT order_date AS revenue_date, sum(total_amount) AS gross_revenue FROM stg_orders GROUP BY ALL
