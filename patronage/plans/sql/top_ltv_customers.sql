SELECT row_number() OVER (ORDER BY estimated_ltv_inr DESC, customer_id) AS position,
    customer_id, region, rfm_segment, estimated_ltv_inr, churn_risk_tier
FROM {{current_scores}} JOIN crm_customers USING (customer_id)
QUALIFY position <= 100
