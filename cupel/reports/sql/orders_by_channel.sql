SELECT name AS channel,
       (SELECT count(*) FROM stg_orders o WHERE o.channel IS NOT DISTINCT FROM name) AS order_count,
       (SELECT count(*) FROM fact_sales f WHERE f.channel IS NOT DISTINCT FROM name) AS fact_count
FROM (
    SELECT unnest(['web', 'mobile', 'in-store', 'phone']) AS name
    UNION SELECT channel FROM stg_orders)
