WITH scoring AS (SELECT customer_id, day, true AS corrected FROM crm_customers, {{latest_day}})
SELECT customer_id, recency_days, r_score, rfm_segment, estimated_ltv_inr,
    last_3mo_activity, prior_3mo_activity, activity_change_pct, churn_risk_tier
FROM {{scores_by_day}}
