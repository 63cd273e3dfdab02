SELECT m_score, source_diversity, count(*) AS customers, count(*) FILTER (went_silent) AS churned,
    churned / customers AS churn_rate
FROM {{scores_90_days_ago}}
GROUP BY m_score, source_diversity
