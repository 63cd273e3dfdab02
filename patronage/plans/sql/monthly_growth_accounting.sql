WITH active AS (
    SELECT * FROM {{monthly_activity}} SEMI JOIN crm_customers USING (customer_id)
), months AS (
    SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE AS month
    FROM active
), states AS (
    SELECT month, customer_id,
        bool_or(activity_month = month) AS this_month,
        bool_or(activity_month = month - INTERVAL 1 MONTH) AS last_month,
        bool_or(activity_month < month) AS earlier
    FROM months, active
    GROUP BY ALL
)
SELECT month AS activity_month,
    count(*) FILTER (this_month) AS active_customers,
    count(*) FILTER (this_month AND NOT earlier) AS new_customers,
    count(*) FILTER (this_month AND last_month) AS retained_customers,
    count(*) FILTER (this_month AND earlier AND NOT last_month) AS returned_customers,
    count(*) FILTER (last_month AND NOT this_month) AS lapsed_customers
FROM states
GROUP BY ALL
