SELECT source, record_key, record_id, customer_id, activity_date FROM {{loaded_activity}}
