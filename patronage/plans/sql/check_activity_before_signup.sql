SELECT customer_id, signup_date, min(activity_date) AS first_activity_date, count(*) AS rows_before_signup,
    count(*) FILTER (activity_date < date_trunc('month', signup_date)) AS rows_before_cohort_month
FROM crm_customers JOIN {{unified_activity}} USING (customer_id)
WHERE activity_date < signup_date
GROUP BY ALL
