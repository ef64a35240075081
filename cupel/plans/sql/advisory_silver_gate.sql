SELECT * REPLACE (least(check_no, 4) AS check_no) FROM silver_gate WHERE check_no IN (1, 2, 5)
UNION ALL
SELECT 3, 'stg_order_items rows without a match in stg_products', count(*), count(*) = 0
FROM stg_order_items ANTI JOIN stg_products USING (product_id)
