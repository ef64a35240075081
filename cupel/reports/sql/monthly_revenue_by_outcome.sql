SELECT order_month, outcome,
       ifnull(sum(order_total) FILTER (order_status = upper(outcome)), 0) AS revenue
FROM (SELECT *, unnest(['Completed', 'Cancelled', 'Returned']) AS outcome FROM fact_sales)
WHERE order_month NOTNULL
GROUP BY order_month, outcome
