SELECT customer_id, signup_date, recency_days, frequency_months, monetary_6mo_inr, source_diversity,
    last_3mo_activity, prior_3mo_activity
FROM crm_customers JOIN {{current_scores}} USING (customer_id)
