SELECT churn_risk_tier, segment, count(*) AS customers,
    (sum(count(*)) OVER (PARTITION BY churn_risk_tier))::BIGINT AS tier_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_of_segment
FROM {{churn_risk_scores}} JOIN crm_customers USING (customer_id)
GROUP BY churn_risk_tier, segment
