SELECT revenue_date, unnest(['GROSS_REVENUE', 'TOTAL_ORDERS', 'UNIQUE_CUSTOMERS']) AS metric,
       unnest([gross_revenue, total_orders, unique_customers]) AS value
FROM fact_daily_revenue
