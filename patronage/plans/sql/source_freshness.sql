SELECT source, count(customer_id) AS row_count, count(DISTINCT customer_id) AS customers,
    min(activity_date) AS first_date, max(activity_date) AS last_date,
    day AS reference_date, (day - last_date)::INT AS days_behind
FROM unnest(['transaction', 'event', 'web_session', 'social', 'support']) AS sources(source)
CROSS JOIN {{latest_day}}
LEFT JOIN {{unified_activity}} USING (source)
GROUP BY source, day
