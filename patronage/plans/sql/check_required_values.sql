SELECT DISTINCT record_id, target_table, column_name
FROM {{inbound_fields}}
WHERE field IS NULL AND column_name <> 'csat_score'
