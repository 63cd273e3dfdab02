SELECT customer_id, recency_days, last_3mo_activity, prior_3mo_activity, activity_change_pct, churn_risk_tier
FROM {{current_scores}}
