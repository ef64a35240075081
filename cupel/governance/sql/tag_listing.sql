SELECT object_schema, object_name, column_name, tag_name, tag_value
FROM tag_references WHERE object_database = 'RETAIL'
