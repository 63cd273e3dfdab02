SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_size, count(*) >= 5 AS is_in_grid
FROM crm_customers
GROUP BY cohort_month
