SELECT *, order_id NOTNULL AND count(DISTINCT action) OVER (PARTITION BY order_id) = 2 AS is_update
FROM (
    SELECT *, 'INSERT' AS action FROM (FROM bronze_orders EXCEPT ALL FROM bronze_orders_prior)
    UNION ALL
    SELECT *, 'DELETE' FROM (FROM bronze_orders_prior EXCEPT ALL FROM bronze_orders))
