WITH RECURSIVE moves AS (
    SELECT from_tier, to_tier, sum(customers) AS customers FROM {{churn_tier_transitions}} GROUP BY ALL
), chances AS (
    SELECT from_tier, to_tier, customers / sum(customers) OVER (PARTITION BY from_tier) AS chance FROM moves
    UNION ALL
    SELECT churn_risk_tier, churn_risk_tier, (churn_risk_tier NOT IN (SELECT from_tier FROM moves))::INT
    FROM {{tier_names}}
), latest AS (
    SELECT * FROM {{churn_tier_history}} QUALIFY month_end = max(month_end) OVER ()
), forecast AS (
    SELECT 0 AS months_ahead, churn_risk_tier, count(customer_id)::DOUBLE AS expected_customers
    FROM {{tier_names}} LEFT JOIN latest USING (churn_risk_tier)
    GROUP BY churn_risk_tier
    UNION ALL
    SELECT months_ahead + 1, to_tier, sum(expected_customers * chance)
    FROM forecast JOIN chances ON from_tier = churn_risk_tier
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_tier
)
SELECT * FROM forecast
