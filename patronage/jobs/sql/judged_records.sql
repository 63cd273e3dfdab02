SELECT *, coalesce(malformation, if(
    is_stored OR record_id > min(record_id) OVER (PARTITION BY target_table, record_key, malformation),
    'duplicate_key',
    'loaded'
)) AS outcome
FROM {{screened_records}}
