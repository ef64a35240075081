SELECT d AS date_key, d AS full_date, dayofweek(d)::INT AS day_of_week,
       strftime(d, '%a') AS day_name, isodow(d) >= 6 AS is_weekend, day(d)::INT AS day_of_month,
       week(d)::INT AS week_of_year, month(d)::INT AS month_num, strftime(d, '%b') AS month_name,
       quarter(d)::INT AS quarter_num, 'Q' || quarter(d) AS quarter_name, year(d)::INT AS year_num,
       ['FQ4', 'FQ1', 'FQ2', 'FQ3'][quarter(d)] AS fiscal_quarter,
       date_trunc('month', d)::DATE AS first_day_of_month, last_day(d) AS last_day_of_month
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d
    FROM stg_orders)
