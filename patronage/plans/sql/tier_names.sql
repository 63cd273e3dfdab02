SELECT unnest(['CRITICAL', 'AT_RISK', 'MONITOR', 'HEALTHY']) AS churn_risk_tier
