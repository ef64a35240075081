SELECT order_id, customer_id, order_date, upper(trim(status, ' ')) AS status,
       lower(trim(sales_channel, ' ')) AS channel, total_amount,
       (DATE '2024-06-30' - order_date)::INT AS days_since_order,
       total_amount > 5000 AS is_high_value,
       strftime(order_date, '%a') AS order_day_of_week,
       (isodow(order_date) >= 6) IS TRUE AS is_weekend_order
FROM bronze_orders
WHERE order_id NOTNULL AND customer_id NOTNULL AND total_amount >= 0
