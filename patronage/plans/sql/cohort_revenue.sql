WITH cells AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
        count(DISTINCT hub.customer_id) AS cohort_size,
        month_offset::INT AS month_offset,
        count(DISTINCT hub.customer_id) FILTER (amount > 0) AS buyers,
        coalesce(sum(amount), 0) AS revenue
    FROM crm_customers AS hub
    CROSS JOIN range(13) AS offsets(month_offset)
    LEFT JOIN customer_transactions AS purchase
        ON purchase.customer_id = hub.customer_id
        AND date_trunc('month', transaction_date) = date_trunc('month', signup_date) + to_months(month_offset::INT)
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue), revenue::DOUBLE AS revenue_inr,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE / cohort_size
        AS cumulative_per_customer_inr
FROM cells
WHERE cohort_size >= 5
