SELECT model, column_name, value, count(*) AS occurrences
FROM silver_cells
JOIN (VALUES
    ('stg_customers', 'segment', ['REGULAR', 'VIP', 'NEW', 'PREMIUM']),
    ('stg_orders', 'status', ['SHIPPED', 'CANCELLED', 'COMPLETED', 'PENDING', 'RETURNED']),
    ('stg_payments', 'status', ['COMPLETED', 'FAILED', 'REFUNDED', 'PENDING']),
    ('stg_shipments', 'status', ['IN_TRANSIT', 'DELIVERED', 'RETURNED', 'OUT_FOR_DELIVERY'])
) lists(model, column_name, allowed) USING (model, column_name)
WHERE NOT list_contains(allowed, value)
GROUP BY ALL
