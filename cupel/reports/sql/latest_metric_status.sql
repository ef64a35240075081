SELECT DISTINCT ON (table_schema, table_name, metric_name, argument_names)
       table_schema, table_name, metric_name, argument_names, measurement_time, value,
       CASE WHEN value ISNULL THEN NULL
            WHEN metric_name IN ('NULL_COUNT', 'DUPLICATE_COUNT', 'DMF_POSITIVE_AMOUNTS',
                                 'DMF_ORDERS_CUSTOMER_FK', 'DMF_ORDER_CUSTOMER_INTEGRITY')
                THEN if(value = 0, 'PASS', 'FAIL (' || value || ')')
            WHEN metric_name = 'ROW_COUNT' THEN if(value > 0, 'OK', 'EMPTY')
            WHEN metric_name = 'FRESHNESS' THEN value || 's ago'
            ELSE value::TEXT END AS status
FROM metric_results
ORDER BY measurement_time DESC, value DESC NULLS LAST
