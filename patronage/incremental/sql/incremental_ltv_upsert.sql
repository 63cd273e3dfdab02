SELECT customer_id, recency_days, frequency_months, monetary_6mo_inr, source_diversity,
    r_score, f_score, m_score, rfm_total, rfm_segment, estimated_ltv_inr, previous_segment
FROM {{results_after_load}}
LEFT JOIN (SELECT customer_id, rfm_segment AS previous_segment FROM {{ltv_scores}}) USING (customer_id)
WHERE customer_id IS NOT NULL
