SELECT * FROM (
    VALUES
        ('crm_customers', ['customer_id', 'signup_date', 'segment', 'region', 'acquisition_channel']),
        ('customer_transactions',
            ['transaction_id', 'customer_id', 'transaction_date', 'amount', 'product_category', 'channel']),
        ('product_events', ['event_id', 'customer_id', 'event_type', 'event_timestamp']),
        ('web_sessions',
            ['session_id', 'customer_id', 'session_date', 'duration_seconds', 'pages_viewed', 'device']),
        ('social_engagement', ['engagement_id', 'customer_id', 'engagement_date', 'platform', 'engagement_type']),
        ('support_interactions',
            ['interaction_id', 'customer_id', 'interaction_date', 'channel', 'resolved', 'csat_score'])
) AS layouts(target_table, column_names)
