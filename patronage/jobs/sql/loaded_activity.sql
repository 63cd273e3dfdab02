WITH sources(target_table, source, date_position) AS (
    VALUES ('customer_transactions', 'transaction', 3), ('product_events', 'event', 4),
        ('web_sessions', 'web_session', 3), ('social_engagement', 'social', 3),
        ('support_interactions', 'support', 3)
)
SELECT target_table, source, record_key, record_id, received_at, field_values[2] AS customer_id,
    try_cast(left(field_values[date_position], 10) AS DATE) AS activity_date,
    if(source = 'transaction', try_cast(field_values[4] AS DECIMAL(18, 2)), NULL) AS amount
FROM {{judged_records}} JOIN sources USING (target_table)
WHERE outcome = 'loaded'
