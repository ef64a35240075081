WITH tested AS (
    SELECT model, column_name, value, column_name IN (required[1], 'email') AS is_key
    FROM gold_cells
    JOIN (VALUES
        ('fact_sales', ['order_id', 'customer_id', 'order_status', 'order_total', 'net_revenue']),
        ('dim_customers',
            ['customer_id', 'email', 'full_name', 'segment', 'loyalty_tier', 'cancellation_rate']),
        ('dim_products', ['product_id', 'category', 'price_tier', 'sales_tier']),
        ('dim_dates', ['date_key', 'month_num', 'year_num']),
        ('fact_shipment_performance',
            ['shipment_id', 'order_id', 'customer_id', 'carrier', 'shipping_speed']),
        ('fact_payment_summary',
            ['order_id', 'customer_id', 'payment_success_rate', 'payment_outcome']),
        ('fact_daily_revenue', ['revenue_date', 'total_orders', 'gross_revenue', 'net_revenue'])
    ) lists(model, required) USING (model)
    WHERE list_contains(required, column_name))
SELECT model, column_name, 'not_null' AS test, count(*) - count(value) AS failures
FROM tested GROUP BY ALL
UNION ALL
SELECT model, column_name, 'unique', count(value) FILTER (n > 1)
FROM (SELECT model, column_name, value, count(*) AS n FROM tested WHERE is_key GROUP BY ALL)
GROUP BY ALL
UNION ALL
SELECT model, column_name, 'accepted_values',
       count(DISTINCT value) FILTER (NOT list_contains(allowed, value))
FROM tested
JOIN (VALUES
    ('loyalty_tier', ['PLATINUM', 'GOLD', 'SILVER', 'BRONZE']),
    ('price_tier', ['BUDGET', 'MID_RANGE', 'PREMIUM', 'LUXURY']),
    ('sales_tier', ['TOP_SELLER', 'STRONG', 'ACTIVE', 'NO_SALES']),
    ('shipping_speed', ['SAME_DAY', 'FAST', 'STANDARD', 'SLOW', 'PENDING']),
    ('payment_outcome', ['CLEAN', 'RECOVERED', 'ALL_FAILED', 'REFUNDED', 'NO_PAYMENT'])
) lists(column_name, allowed) USING (column_name)
GROUP BY model, column_name
UNION ALL
SELECT model, column_name, 'relationships',
       count(*) FILTER (value NOT IN (SELECT customer_id::TEXT FROM dim_customers))
FROM tested WHERE column_name = 'customer_id' AND NOT is_key
GROUP BY model, column_name
