SELECT customer_id, date_trunc('month', activity_date)::DATE AS activity_month, count(*) AS activity_rows,
    count(DISTINCT source) AS active_sources, max(activity_date) AS last_activity_date
FROM {{unified_activity}}
GROUP BY ALL
