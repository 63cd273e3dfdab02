SELECT customer_id, last_spend::DOUBLE AS last_spend_inr, prior_spend::DOUBLE AS prior_spend_inr,
    (100 * (last_spend - prior_spend))::DOUBLE / prior_spend::DOUBLE AS spend_change_pct, churn_risk_tier
FROM {{current_scores}}
WHERE prior_spend > 0 AND last_spend < 0.7 * prior_spend
