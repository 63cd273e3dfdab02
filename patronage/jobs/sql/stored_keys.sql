SELECT 'crm_customers' AS target_table, customer_id AS record_key FROM crm_customers
UNION ALL SELECT 'customer_transactions', transaction_id FROM customer_transactions
UNION ALL SELECT 'product_events', event_id FROM product_events
UNION ALL SELECT 'web_sessions', session_id FROM web_sessions
UNION ALL SELECT 'social_engagement', engagement_id FROM social_engagement
UNION ALL SELECT 'support_interactions', interaction_id FROM support_interactions
