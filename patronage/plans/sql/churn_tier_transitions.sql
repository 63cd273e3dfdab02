WITH history AS {{churn_tier_history}},
moves AS (
    SELECT later.month_end, earlier.churn_risk_tier AS from_tier, later.churn_risk_tier AS to_tier,
        count(*) AS customers
    FROM history AS earlier
    JOIN history AS later
        ON later.customer_id = earlier.customer_id AND later.month_end = last_day(earlier.month_end + 1)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY month_end, from_tier) AS share_of_from_tier FROM moves
