SELECT source, customer_id, count(*) AS orphan_rows,
    min(activity_date) AS first_date, max(activity_date) AS last_date
FROM {{unified_activity}} ANTI JOIN crm_customers USING (customer_id)
GROUP BY ALL
