WITH ranked AS (
    SELECT *, list_position(['CRITICAL', 'AT_RISK', 'MONITOR', 'HEALTHY'], churn_risk_tier) AS tier_rank
    FROM {{churn_risk_scores}}
)
SELECT customer_id, row_number() OVER (ORDER BY tier_rank, recency_days DESC NULLS LAST, customer_id) AS position,
    churn_risk_tier, tier_rank, recency_days
FROM ranked
