SELECT customer_id, date_trunc('month', activity_date)::DATE AS activity_month
FROM {{unified_activity}}
GROUP BY ALL
