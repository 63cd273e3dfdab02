WITH tiers AS (
    SELECT churn_risk_tier, count(customer_id) AS customers, count(*) FILTER (went_silent) AS churned
    FROM {{tier_names}}
    LEFT JOIN (SELECT * FROM {{scores_90_days_ago}} WHERE source_diversity > 0) USING (churn_risk_tier)
    GROUP BY ALL
)
SELECT *, churned / nullif(customers, 0) AS churn_rate,
    churn_rate / (nullif(sum(churned) OVER (), 0) / sum(customers) OVER ()) AS lift
FROM tiers
