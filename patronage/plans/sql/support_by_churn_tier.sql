SELECT churn_risk_tier, channel, count(*) AS contacts, count(DISTINCT customer_id) AS customers,
    avg((resolved = 1)::INT) AS resolution_rate,
    count(*) FILTER (csat_score BETWEEN 1 AND 5) AS rated_contacts,
    avg(csat_score) FILTER (csat_score BETWEEN 1 AND 5) AS avg_csat
FROM support_interactions JOIN {{churn_risk_scores}} USING (customer_id)
GROUP BY ALL
