SELECT product_id, trim(product_name, ' ') AS product_name,
       upper(trim(category, ' ')) AS category, upper(trim(subcategory, ' ')) AS subcategory,
       trim(brand, ' ') AS brand, list_price AS unit_price, cost_price, stock_quantity,
       (list_price - cost_price)::DECIMAL(12, 2) AS profit_margin,
       (100 * profit_margin / list_price)::DECIMAL(28, 10)::DECIMAL(18, 2) AS margin_pct,
       CASE WHEN list_price < 200 THEN 'BUDGET' WHEN list_price < 500 THEN 'MID_RANGE'
            WHEN list_price < 800 THEN 'PREMIUM' ELSE 'LUXURY' END AS price_tier,
       (stock_quantity < 100) IS TRUE AS is_low_stock
FROM bronze_products
WHERE product_id NOTNULL AND list_price > 0 AND cost_price >= 0
