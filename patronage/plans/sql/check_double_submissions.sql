WITH repeats(source, first_key, customer_id, activity_date, copies) AS (
    SELECT 'transaction', min(transaction_id), customer_id, transaction_date, count(*)
    FROM customer_transactions GROUP BY customer_id, transaction_date, amount, product_category, channel
    UNION ALL SELECT 'event', min(event_id), customer_id, event_timestamp::DATE, count(*)
    FROM product_events GROUP BY customer_id, event_type, event_timestamp
    UNION ALL SELECT 'web_session', min(session_id), customer_id, session_date, count(*)
    FROM web_sessions GROUP BY customer_id, session_date, duration_seconds, pages_viewed, device
    UNION ALL SELECT 'social', min(engagement_id), customer_id, engagement_date, count(*)
    FROM social_engagement GROUP BY customer_id, engagement_date, platform, engagement_type
    UNION ALL SELECT 'support', min(interaction_id), customer_id, interaction_date, count(*)
    FROM support_interactions GROUP BY customer_id, interaction_date, channel, resolved, csat_score
)
SELECT * FROM repeats WHERE copies > 1
