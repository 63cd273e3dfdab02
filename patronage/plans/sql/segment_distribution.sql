SELECT rfm_segment, count(*) AS customers,
    min(estimated_ltv_inr) AS min_ltv, max(estimated_ltv_inr) AS max_ltv, sum(estimated_ltv_inr) AS total_ltv
FROM {{ltv_scores}}
GROUP BY ALL
