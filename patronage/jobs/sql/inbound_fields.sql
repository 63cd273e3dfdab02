SELECT record_id, target_table, unnest(column_names) AS column_name, unnest(field_values) AS field
FROM inbound_records JOIN {{table_layouts}} USING (target_table)
WHERE len(field_values) = len(column_names)
