SELECT churn_risk_tier, profile_name, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY churn_risk_tier) AS share_of_tier,
    count(*) / sum(count(*)) OVER (PARTITION BY profile_name) AS share_of_profile
FROM {{classify_activity_profiles}}
GROUP BY churn_risk_tier, profile_name
