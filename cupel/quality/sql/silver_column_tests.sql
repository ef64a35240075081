SELECT model, column_name, 'not_null' AS test, count(*) - count(value) AS failures
FROM silver_cells
WHERE column_name IN (
        'customer_id', 'order_id', 'order_item_id', 'product_id', 'payment_id', 'shipment_id',
        'email', 'full_name', 'email_domain', 'customer_tenure_days', 'segment', 'status',
        'total_amount', 'days_since_order', 'order_day_of_week', 'quantity', 'discount_pct',
        'line_total', 'category', 'margin_pct', 'price_tier', 'payment_method_group',
        'shipping_speed')
    OR (model, column_name) = ('stg_products', 'unit_price')
GROUP BY ALL
UNION ALL
SELECT model, column_name, 'unique', count(value)
FROM (SELECT DISTINCT model, column_name FROM silver_cells)
LEFT JOIN unique_violations USING (model, column_name)
WHERE column_name IN ('email', model[5:-2] || '_id')
GROUP BY ALL
UNION ALL
-- The three derived classes can't take an unlisted value.
SELECT model, column_name, 'accepted_values', count(value)
FROM (SELECT DISTINCT model, column_name FROM silver_cells)
LEFT JOIN accepted_values_violations USING (model, column_name)
WHERE column_name IN ('segment', 'status', 'price_tier', 'payment_method_group', 'shipping_speed')
GROUP BY ALL
UNION ALL
SELECT model, column_name, 'relationships', count(missing_key)
FROM (SELECT DISTINCT model, column_name FROM silver_cells)
LEFT JOIN relationship_violations USING (model, column_name)
WHERE suffix(column_name, '_id') AND column_name <> model[5:-2] || '_id'
GROUP BY ALL
