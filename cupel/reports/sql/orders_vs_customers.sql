SELECT revenue_date, unnest(['Orders', 'Customers']) AS metric,
       unnest([total_orders, unique_customers]) AS value
FROM fact_daily_revenue
