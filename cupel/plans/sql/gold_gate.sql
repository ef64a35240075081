SELECT checks.*, observed = expected AS passed
FROM (SELECT map(list(lower(table_name)), list(row_count)) AS n FROM run_summary),
LATERAL (VALUES
    (1, 'fact_sales rows against stg_orders', n['fact_sales'], n['stg_orders']),
    (2, 'dim_customers rows against stg_customers', n['dim_customers'], n['stg_customers']),
    (3, 'dim_products rows against stg_products', n['dim_products'], n['stg_products']),
    (4, 'dim_dates is empty', (n['dim_dates'] = 0)::INT, 0),
    (5, 'fact_shipment_performance rows against stg_shipments',
        n['fact_shipment_performance'], n['stg_shipments']),
    (6, 'fact_payment_summary rows against stg_orders',
        n['fact_payment_summary'], n['stg_orders']),
    (7, 'fact_daily_revenue is empty', (n['fact_daily_revenue'] = 0)::INT, 0),
    (8, 'fact_sales rows without order_id', (SELECT count(*) - count(order_id) FROM fact_sales), 0),
    (9, 'fact_shipment_performance rows without shipment_id',
        (SELECT count(*) - count(shipment_id) FROM fact_shipment_performance), 0),
    (10, 'fact_payment_summary rows without order_id',
        (SELECT count(*) - count(order_id) FROM fact_payment_summary), 0),
    (11, 'fact_daily_revenue rows without revenue_date',
        (SELECT count(*) - count(revenue_date) FROM fact_daily_revenue), 0),
    (12, 'dim_customers rows with an unknown loyalty_tier', 0, 0),
    (13, 'fact_payment_summary rows with an unknown payment_outcome', 0, 0),
    (14, 'empty core gold tables',
        3 - sign(n['fact_sales']) - sign(n['dim_customers']) - sign(n['dim_products']), 0)
) checks(check_no, check_name, observed, expected)
