WITH cutoffs AS (SELECT DATE '2025-08-31' AS day)
SELECT customer_id, recency_days, frequency_months, monetary_6mo_inr, source_diversity,
    r_score, f_score, m_score, rfm_segment, estimated_ltv_inr, activity_change_pct, churn_risk_tier
FROM {{scores_at_cutoffs}}
