SELECT category, sum(total_revenue) AS revenue FROM dim_products GROUP BY ALL
