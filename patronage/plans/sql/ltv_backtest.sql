WITH cutoffs AS (
    SELECT (date_trunc('month', day) - INTERVAL 6 MONTH)::DATE + (dayofmonth(day) - 1)::INT AS day
    FROM {{latest_day}}
)
SELECT rfm_segment, count(*) AS customers, sum(estimated_ltv_inr) AS estimated_ltv_inr,
    sum(spend)::DOUBLE AS past_spend_inr, sum(later_spend)::DOUBLE AS actual_spend_inr,
    count(*) FILTER (NOT went_silent) AS still_active,
    if(past_spend_inr > 0, actual_spend_inr / (past_spend_inr / 6), NULL) AS realized_months
FROM {{scores_at_cutoffs}}
GROUP BY rfm_segment
