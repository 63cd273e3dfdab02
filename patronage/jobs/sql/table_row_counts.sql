SELECT target_table AS table_name, count(record_key) AS row_count
FROM {{table_layouts}} LEFT JOIN {{stored_keys}} USING (target_table)
GROUP BY ALL
