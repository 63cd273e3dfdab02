SELECT customer_id, recency_days, monetary_6mo_inr, rfm_segment, estimated_ltv_inr,
    activity_change_pct, churn_risk_tier
FROM {{results_after_load}}
WHERE customer_id IS NOT NULL
