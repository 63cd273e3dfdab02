SELECT customer_id, transaction_date AS activity_date, 'transaction' AS source, amount
FROM customer_transactions
UNION ALL SELECT customer_id, event_timestamp::DATE, 'event', NULL FROM product_events
UNION ALL SELECT customer_id, session_date, 'web_session', NULL FROM web_sessions
UNION ALL SELECT customer_id, engagement_date, 'social', NULL FROM social_engagement
UNION ALL SELECT customer_id, interaction_date, 'support', NULL FROM support_interactions
