SELECT table_schema || '.' || table_name AS label, argument_names, measurement_time, value
FROM metric_results WHERE metric_name = 'NULL_COUNT'
