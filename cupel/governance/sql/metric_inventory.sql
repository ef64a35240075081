SELECT b.table_schema, table_name, metric_name, ref_arguments AS argument_names, schedule,
       schedule_status
FROM metric_bindings b
JOIN table_inventory t ON t.table_schema = b.table_schema AND table_name = ref_entity_name
