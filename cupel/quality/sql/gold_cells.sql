-- Every value of every gold row, as text.
SELECT model, column_name, doc ->> column_name AS value
FROM (
    SELECT 'dim_customers' AS model, to_json(t) AS doc FROM dim_customers t
    UNION ALL SELECT 'dim_products', to_json(t) FROM dim_products t
    UNION ALL SELECT 'dim_dates', to_json(t) FROM dim_dates t
    UNION ALL SELECT 'fact_sales', to_json(t) FROM fact_sales t
    UNION ALL SELECT 'fact_daily_revenue', to_json(t) FROM fact_daily_revenue t
    UNION ALL SELECT 'fact_payment_summary', to_json(t) FROM fact_payment_summary t
    UNION ALL SELECT 'fact_shipment_performance', to_json(t) FROM fact_shipment_performance t),
unnest(json_keys(doc)) names(column_name)
