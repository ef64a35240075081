WITH sizes AS (
    SELECT feed, count(*) AS n, count(id) AS filled, count(DISTINCT id) AS different,
           list_position(
               ['customers', 'orders', 'order_items', 'products', 'payments', 'shipments'], feed
           ) AS place
    FROM bronze_ids GROUP BY feed)
SELECT place AS check_no, feed || ' rows' AS check_name, n AS observed, n > 0 AS passed FROM sizes
UNION ALL SELECT 6 + place, feed || ' rows without ' || feed[:-2] || '_id', n - filled, n = filled
FROM sizes WHERE place <= 2
UNION ALL SELECT 8 + place, feed || ' rows beyond one per id', n - different, n = different
FROM sizes WHERE place <= 2
