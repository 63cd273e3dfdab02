WITH cells AS (
    SELECT rfm_segment, churn_risk_tier,
        count(customer_id) AS customers, coalesce(sum(estimated_ltv_inr), 0) AS total_ltv_inr
    FROM unnest(['Champion', 'Loyal', 'At Risk (was active)', 'Lost', 'Developing']) AS labels(rfm_segment)
    CROSS JOIN {{tier_names}}
    LEFT JOIN {{current_scores}} USING (rfm_segment, churn_risk_tier)
    GROUP BY ALL
)
SELECT *, total_ltv_inr / nullif(sum(total_ltv_inr) OVER (), 0) AS share_of_ltv FROM cells
