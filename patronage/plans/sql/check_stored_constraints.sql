-- Joining the required values with || gives null if any of them is null.
WITH stored(table_name, row_key, customer_id, required_values) AS (
    SELECT 'crm_customers', customer_id, customer_id, signup_date || segment || region || acquisition_channel
    FROM crm_customers
    UNION ALL
    SELECT 'customer_transactions', transaction_id, customer_id,
        channel || transaction_date || amount || product_category
    FROM customer_transactions
    UNION ALL
    SELECT 'product_events', event_id, customer_id, event_type || event_timestamp
    FROM product_events
    UNION ALL
    SELECT 'web_sessions', session_id, customer_id, device || session_date || duration_seconds || pages_viewed
    FROM web_sessions
    UNION ALL
    SELECT 'social_engagement', engagement_id, customer_id, engagement_date || platform || engagement_type
    FROM social_engagement
    UNION ALL
    SELECT 'support_interactions', interaction_id, customer_id, interaction_date || channel || resolved
    FROM support_interactions
), judged AS (
    SELECT table_name, unnest(['not_null', 'primary_key', 'foreign_key']) AS constraint_name,
        unnest([
            (row_key || customer_id || required_values) IS NULL,
            count(*) OVER (PARTITION BY table_name, row_key) > 1,
            NOT EXISTS (SELECT 1 FROM crm_customers AS hub WHERE hub.customer_id = stored.customer_id)
        ]) AS violates
    FROM stored
)
SELECT table_name, constraint_name, count(*) FILTER (violates) AS violating_rows
FROM (SELECT target_table AS table_name FROM {{table_layouts}})
CROSS JOIN unnest(['not_null', 'primary_key', 'foreign_key']) AS constraints(constraint_name)
LEFT JOIN judged USING (table_name, constraint_name)
WHERE table_name <> 'crm_customers' OR constraint_name <> 'foreign_key'
GROUP BY ALL
