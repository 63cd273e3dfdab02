-- The scores and the retention grid, one below the other, over tables that hide the stored ones.
WITH added AS (
    SELECT target_table, field_values AS v FROM {{judged_records}} WHERE outcome = 'loaded'
)
SELECT * FROM (
    WITH crm_customers AS (
        SELECT customer_id, signup_date FROM main.crm_customers
        UNION ALL SELECT v[1], v[2]::DATE FROM added WHERE target_table = 'crm_customers'
    ), customer_transactions AS (
        SELECT customer_id, transaction_date, amount FROM main.customer_transactions
        UNION ALL SELECT v[2], v[3]::DATE, v[4]::DECIMAL(18, 2) FROM added
        WHERE target_table = 'customer_transactions'
    ), product_events AS (
        SELECT customer_id, event_timestamp FROM main.product_events
        UNION ALL SELECT v[2], v[4]::TIMESTAMP FROM added WHERE target_table = 'product_events'
    ), web_sessions AS (
        SELECT customer_id, session_date FROM main.web_sessions
        UNION ALL SELECT v[2], v[3]::DATE FROM added WHERE target_table = 'web_sessions'
    ), social_engagement AS (
        SELECT customer_id, engagement_date FROM main.social_engagement
        UNION ALL SELECT v[2], v[3]::DATE FROM added WHERE target_table = 'social_engagement'
    ), support_interactions AS (
        SELECT customer_id, interaction_date FROM main.support_interactions
        UNION ALL SELECT v[2], v[3]::DATE FROM added WHERE target_table = 'support_interactions'
    )
    SELECT * FROM {{current_scores}} UNION ALL BY NAME SELECT * FROM {{cohort_retention}}
)
