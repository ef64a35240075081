SELECT 1 AS check_no, 'dim_customers rows' AS check_name, count(*) AS observed,
       count(*) > 0 AS passed
FROM dim_customers
UNION ALL SELECT 2, 'dim_products rows', count(*), count(*) > 0 FROM dim_products
UNION ALL SELECT 3, 'fact_sales rows', count(*), count(*) > 0 FROM fact_sales
UNION ALL SELECT 4, 'dim_customers rows without customer_id', count(*), count(*) = 0
FROM dim_customers WHERE customer_id ISNULL
