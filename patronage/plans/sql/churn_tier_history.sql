WITH days AS (
    SELECT unnest(generate_series(min(signup_date), {{latest_day}}, INTERVAL 1 DAY))::DATE AS day
    FROM crm_customers
), cutoffs AS (SELECT day FROM days WHERE day = last_day(day))
SELECT customer_id, day AS month_end, recency_days, last_3mo_activity, prior_3mo_activity,
    activity_change_pct, churn_risk_tier
FROM {{scores_at_cutoffs}}
