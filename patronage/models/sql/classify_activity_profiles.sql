-- The five standard behavior profiles.
WITH profiles(place, profile_name, weight, start_rate, decay) AS (
    VALUES (1, 'loyal_high_value', 0.15, 0.90, 0.02), (2, 'steady_regular', 0.30, 0.65, 0.05),
        (3, 'seasonal', 0.20, 0.40, 0.03), (4, 'early_churner', 0.20, 0.55, 0.35),
        (5, 'one_time_dabbler', 0.15, 0.20, 0.60)
), chances AS (
    SELECT *, ln(start_rate) + month_index * ln(1 - decay) AS log_chance
    FROM crm_customers CROSS JOIN profiles LEFT JOIN {{tenure_months}} USING (customer_id)
), scores AS (
    SELECT customer_id, place, profile_name,
        ln(weight) + coalesce(sum(if(is_active, log_chance, ln(1 - exp(log_chance)))), 0) AS log_score,
        exp(log_score - max(log_score) OVER (PARTITION BY customer_id)) AS score
    FROM chances
    GROUP BY customer_id, place, profile_name, weight
)
SELECT customer_id, first(profile_name ORDER BY score DESC, place) AS profile_name,
    max(score) / sum(score) AS posterior, churn_risk_tier
FROM scores JOIN {{churn_risk_scores}} USING (customer_id)
GROUP BY customer_id, churn_risk_tier
