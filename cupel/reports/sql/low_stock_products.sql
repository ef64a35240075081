SELECT product_id, product_name, category, brand, stock_quantity, total_units_sold,
       days_of_stock_remaining, stock_quantity < 10 AS is_critical
FROM dim_products WHERE is_low_stock
