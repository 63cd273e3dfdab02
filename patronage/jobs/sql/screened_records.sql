WITH checks AS (
    SELECT record_id,
        bool_or(field IS NULL AND column_name <> 'csat_score') AS lacks_value,
        bool_and(field IS NULL OR CASE
            WHEN column_name LIKE '%date' THEN
                regexp_full_match(field, '\d{4}-\d\d-\d\d') AND coalesce(year(try_cast(field AS DATE)) > 0, false)
            WHEN column_name = 'event_timestamp' THEN
                regexp_full_match(field, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
                AND coalesce(year(try_cast(field AS TIMESTAMP)) > 0, false)
            WHEN column_name = 'amount' THEN regexp_full_match(field, '-?0*\d{1,16}(\.\d\d?)?')
            WHEN column_name IN ('duration_seconds', 'pages_viewed', 'resolved', 'csat_score') THEN
                regexp_full_match(field, '-?\d+') AND try_cast(field AS INT) IS NOT NULL
            ELSE true
        END) AS is_readable
    FROM {{inbound_fields}}
    GROUP BY ALL
)
SELECT records.*, field_values[1] AS record_key,
    (records.target_table, field_values[1]) IN {{stored_keys}} AS is_stored,
    CASE
        WHEN column_names IS NULL THEN 'unknown_table'
        WHEN lacks_value IS NULL THEN 'wrong_length'
        WHEN lacks_value THEN 'missing_value'
        WHEN NOT is_readable THEN 'bad_value'
    END AS malformation
FROM (SELECT DISTINCT * FROM inbound_records) AS records
LEFT JOIN {{table_layouts}} USING (target_table)
LEFT JOIN checks USING (record_id)
