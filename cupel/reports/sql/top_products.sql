SELECT row_number() OVER (
           ORDER BY total_revenue DESC, product_id, product_name, category, brand, price_tier,
                    margin_pct, stock_quantity)::INT AS revenue_rank,
       product_id, product_name, category, brand, price_tier, sales_tier, total_revenue,
       total_units_sold, orders_with_product, margin_pct, stock_quantity, is_low_stock,
       days_of_stock_remaining
FROM dim_products QUALIFY revenue_rank <= 15
