-- Needs scoring(customer_id, day, corrected): whom to score on which day, and whether with the corrections.
WITH bounds AS (
    SELECT *,
        (date_trunc('month', day) - INTERVAL 3 MONTH)::DATE + (dayofmonth(day) - 1)::INT AS back_3,
        (date_trunc('month', day) - INTERVAL 6 MONTH)::DATE + (dayofmonth(day) - 1)::INT AS back_6
    FROM scoring
), measured AS (
    SELECT customer_id, day, corrected, back_6,
        (day - max(activity_date) FILTER (activity_date <= day))::INT AS recency_days,
        count(DISTINCT last_day(activity_date)) FILTER (activity_date BETWEEN back_6 AND day) AS frequency_months,
        coalesce(sum(amount) FILTER (activity_date BETWEEN back_6 AND day), 0) AS spend,
        count(DISTINCT source) FILTER (activity_date <= day) AS source_diversity,
        count(*) FILTER (activity_date BETWEEN back_3 AND day) AS last_3mo_activity,
        count(*) FILTER (activity_date BETWEEN back_6 AND back_3 - corrected::INT) AS prior_3mo_activity,
        coalesce(sum(amount) FILTER (activity_date BETWEEN back_3 AND day), 0) AS last_spend,
        coalesce(sum(amount) FILTER (activity_date BETWEEN back_6 AND back_3), 0) AS prior_spend,
        coalesce(sum(amount) FILTER (activity_date > day), 0) AS later_spend,
        count(*) FILTER (activity_date > day) = 0 AS went_silent
    FROM bounds LEFT JOIN {{activity_with_amounts}} USING (customer_id)
    GROUP BY customer_id, day, corrected, back_6
), tiled AS (
    SELECT *,
        (6 - ntile(5) OVER (
            PARTITION BY day ORDER BY corrected AND recency_days IS NULL, recency_days NULLS FIRST, customer_id
        ))::INT AS r_score,
        (ntile(5) OVER (PARTITION BY day ORDER BY frequency_months, customer_id))::INT AS f_score,
        (ntile(5) OVER (PARTITION BY day ORDER BY spend, customer_id))::INT AS m_score,
        round(1000 * (last_3mo_activity - prior_3mo_activity) / nullif(prior_3mo_activity, 0))::BIGINT / 10
            AS activity_change_pct
    FROM measured
), segments(precedence, rfm_segment, horizon, min_r, min_f, min_m) AS (
    VALUES (1, 'Champion', 24, 4, 4, 4), (2, 'Loyal', 12, 3, 3, 1), (3, 'At Risk (was active)', 4, 1, 3, 1),
        (4, 'Developing', 6, 3, 1, 1), (5, 'Lost', 1, 1, 1, 1)
)
SELECT tiled.*, spend::DOUBLE AS monetary_6mo_inr, r_score + f_score + m_score AS rfm_total, rfm_segment,
    (sign(spend) * ((abs(spend * 100)::HUGEINT * horizon + 300) // 600))::DOUBLE AS estimated_ltv_inr,
    CASE
        WHEN recency_days > if(activity_change_pct <= -35, 30, 90) THEN 'CRITICAL'
        WHEN corrected AND recency_days IS NULL THEN 'CRITICAL'
        WHEN activity_change_pct <= -35 OR recency_days > 45 THEN 'AT_RISK'
        ELSE if(activity_change_pct <= -15, 'MONITOR', 'HEALTHY')
    END AS churn_risk_tier
FROM tiled JOIN segments ON r_score >= min_r AND f_score >= min_f AND m_score >= min_m
QUALIFY precedence = min(precedence) OVER (PARTITION BY customer_id, day)
