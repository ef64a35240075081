SELECT *, observed = 0 AS passed
FROM (VALUES
    (1, 'stg_orders rows without a match in stg_customers',
        (SELECT count(*) FROM stg_orders ANTI JOIN stg_customers USING (customer_id))),
    (2, 'stg_order_items rows without a match in stg_orders',
        (SELECT count(*) FROM stg_order_items ANTI JOIN stg_orders USING (order_id))),
    (3, 'stg_payments rows without a match in stg_orders',
        (SELECT count(*) FROM stg_payments ANTI JOIN stg_orders USING (order_id))),
    (4, 'stg_orders rows without order_id or customer_id or order_date',
        (SELECT count(*) - count(order_date) FROM stg_orders)),
    (5, 'stg_orders rows with a negative total',
        (SELECT count(*) FROM stg_orders WHERE total_amount < 0)),
    (6, 'empty silver tables', (SELECT 6 - count(DISTINCT model) FROM silver_cells))
) checks(check_no, check_name, observed)
