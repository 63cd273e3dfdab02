SELECT customer_id, activity_date, source,
    count(*) AS activity_rows, coalesce(sum(amount), 0)::DOUBLE AS spend_inr
FROM (SELECT * FROM {{activity_with_amounts}} UNION ALL BY NAME SELECT * FROM {{loaded_activity}})
GROUP BY ALL
