WITH seen AS (
    SELECT customer_id, signup_date, segment, acquisition_channel,
        greatest(signup_date, max(activity_date)) + 91 AS churn_day,
        count(DISTINCT source) FILTER (activity_date BETWEEN signup_date AND signup_date + 29) AS early_sources
    FROM crm_customers LEFT JOIN {{unified_activity}} USING (customer_id)
    GROUP BY customer_id, signup_date, segment, acquisition_channel
)
SELECT seen.*, churn_day <= day AS has_left, (least(churn_day, day) - signup_date)::INT AS lifetime_days
FROM seen JOIN {{latest_day}} ON signup_date <= day
