SELECT model, column_name, record_id
FROM silver_cells
WHERE value ISNULL AND column_name IN (
    'full_name', 'customer_tenure_days', 'segment', 'status', 'days_since_order',
    'order_day_of_week', 'product_id', 'category')
