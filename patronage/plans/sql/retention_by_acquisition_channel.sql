WITH members AS (
    SELECT customer_id, acquisition_channel AS label, date_trunc('month', signup_date)::DATE AS cohort_month
    FROM crm_customers
)
SELECT label AS acquisition_channel, * EXCLUDE (label, share), share / 10 AS retention_pct
FROM {{retention_cells}}
