SELECT product_id, product_name, category, subcategory, brand, unit_price, cost_price,
       profit_margin, margin_pct, price_tier, stock_quantity, is_low_stock, sold.*,
       if(stock_quantity > 0, total_units_sold / stock_quantity, 0)
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS inventory_turnover,
       if(selling_span_days > 0, stock_quantity * selling_span_days / total_units_sold, NULL)
           ::DECIMAL(28, 8)::BIGINT AS days_of_stock_remaining,
       CASE WHEN total_revenue > 50000 THEN 'TOP_SELLER' WHEN total_revenue > 10000 THEN 'STRONG'
            WHEN total_revenue > 0 THEN 'ACTIVE' ELSE 'NO_SALES' END AS sales_tier
FROM stg_products p,
LATERAL (
    SELECT ifnull(sum(quantity), 0)::BIGINT AS total_units_sold,
           ifnull(sum(line_total), 0) AS total_revenue,
           ifnull(sum(item_margin), 0) AS total_margin,
           count(DISTINCT order_id) AS orders_with_product,
           ifnull(avg(i.unit_price), 0) AS avg_selling_price,
           ifnull(avg(discount), 0) AS avg_discount,
           ifnull(avg(discount_pct), 0) AS avg_discount_pct,
           ifnull(sum(quantity) FILTER (is_discounted), 0)::BIGINT AS discounted_units,
           ifnull(sum(quantity) / count(DISTINCT order_id), 0)
               ::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_units_per_order,
           min(order_date) AS first_sold_date, max(order_date) AS last_sold_date,
           ifnull(max(order_date) - min(order_date), 0)::INT AS selling_span_days,
           ifnull(sum(line_total) FILTER (status = 'RETURNED'), 0) AS returned_revenue
    FROM stg_order_items i JOIN stg_orders USING (order_id)
    WHERE i.product_id = p.product_id) sold
