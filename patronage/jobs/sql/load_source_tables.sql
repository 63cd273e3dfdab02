SELECT record_id, target_table, record_key, outcome FROM {{judged_records}}
