SELECT customer_id, recency_days, last_3mo_activity, prior_3mo_activity, activity_change_pct, churn_risk_tier,
    previous_tier
FROM {{results_after_load}}
LEFT JOIN (SELECT customer_id, churn_risk_tier AS previous_tier FROM {{churn_risk_scores}}) USING (customer_id)
WHERE customer_id IS NOT NULL
