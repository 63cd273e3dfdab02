WITH totals AS (
    SELECT customer_id,
        count(*) FILTER (source = 'transaction') AS transaction_count,
        count(*) FILTER (source = 'event') AS event_count,
        count(*) FILTER (source = 'web_session') AS session_count,
        count(*) FILTER (source = 'social') AS social_count,
        count(*) FILTER (source = 'support') AS support_count,
        coalesce(sum(amount), 0)::DOUBLE AS total_spend_inr,
        min(activity_date) AS first_activity_date,
        max(activity_date) AS last_activity_date
    FROM crm_customers LEFT JOIN {{activity_with_amounts}} USING (customer_id)
    GROUP BY customer_id
), visits AS (
    SELECT customer_id, sum(duration_seconds) AS duration, sum(pages_viewed) AS pages
    FROM web_sessions GROUP BY ALL
), contacts AS (
    SELECT customer_id, count(*) FILTER (resolved = 0) AS unresolved,
        avg(csat_score) FILTER (csat_score BETWEEN 1 AND 5) AS avg_csat
    FROM support_interactions GROUP BY ALL
)
SELECT hub.*, transaction_count, event_count, session_count, social_count, support_count, total_spend_inr,
    coalesce(duration, 0)::BIGINT AS total_duration_seconds, coalesce(pages, 0)::BIGINT AS total_pages,
    coalesce(unresolved, 0) AS unresolved_contacts, avg_csat, first_activity_date, last_activity_date,
    rfm_segment, estimated_ltv_inr, churn_risk_tier
FROM crm_customers AS hub
JOIN totals USING (customer_id)
JOIN {{current_scores}} USING (customer_id)
LEFT JOIN visits USING (customer_id)
LEFT JOIN contacts USING (customer_id)
