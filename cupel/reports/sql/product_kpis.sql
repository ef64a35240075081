SELECT count(*) AS total_products, avg(unit_price)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_price,
       count(*) FILTER (is_low_stock) AS low_stock_count
FROM dim_products
