WITH active AS (
    SELECT DISTINCT customer_id, activity_date AS active_day
    FROM {{unified_activity}} SEMI JOIN crm_customers USING (customer_id)
), days AS (
    SELECT unnest(generate_series(min(active_day), max(active_day), INTERVAL 1 DAY))::DATE AS day FROM active
)
SELECT day AS activity_date,
    count(DISTINCT customer_id) FILTER (active_day = day) AS active_1d,
    count(DISTINCT customer_id) FILTER (active_day > day - 30) AS active_30d,
    count(DISTINCT customer_id) AS active_90d
FROM days LEFT JOIN active ON active_day BETWEEN day - 89 AND day
GROUP BY ALL
