SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, later.rfm_segment AS to_segment,
    count(*) AS customers,
    coalesce(sum(earlier.estimated_ltv_inr), 0) AS ltv_before_inr, sum(later.estimated_ltv_inr) AS ltv_now_inr
FROM {{ltv_scores}} AS later LEFT JOIN {{scores_90_days_ago}} AS earlier USING (customer_id)
GROUP BY ALL
