SELECT target_table AS table_name, field_values[1] AS key_value,
    count(DISTINCT stored.record_key) AS stored_rows, count(DISTINCT record_id) AS inbound_rows,
    count(DISTINCT field_values) AS inbound_versions, min(record_id) AS first_record_id
FROM (SELECT *, field_values[1] AS record_key FROM inbound_records WHERE field_values[1] IS NOT NULL)
JOIN {{table_layouts}} USING (target_table)
LEFT JOIN {{stored_keys}} AS stored USING (target_table, record_key)
GROUP BY table_name, key_value
HAVING stored_rows + inbound_rows > 1
