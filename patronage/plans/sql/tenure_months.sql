WITH months AS (
    SELECT customer_id, date_trunc('month', signup_date) AS first_month,
        unnest(generate_series(first_month, TIMESTAMP '2025-12-31', INTERVAL 1 MONTH))::DATE AS tenure_month
    FROM crm_customers
)
SELECT months.customer_id, tenure_month, date_diff('month', first_month, tenure_month)::INT AS month_index,
    activity_month IS NOT NULL AS is_active
FROM months
LEFT JOIN {{monthly_activity}} AS active
    ON active.customer_id = months.customer_id AND activity_month = tenure_month
