SELECT churn.*, rfm_segment, estimated_ltv_inr
FROM {{churn_risk_scores}} AS churn JOIN {{ltv_scores}} USING (customer_id)
