WITH days AS (
    SELECT DISTINCT customer_id, activity_date FROM {{unified_activity}} SEMI JOIN crm_customers USING (customer_id)
)
SELECT customer_id, activity_date AS return_date,
    lag(activity_date) OVER (PARTITION BY customer_id ORDER BY activity_date) AS previous_date,
    (return_date - previous_date)::INT AS silent_days
FROM days
QUALIFY silent_days > 90
