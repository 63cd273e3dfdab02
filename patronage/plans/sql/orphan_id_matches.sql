WITH orphans AS (
    SELECT customer_id, count(*) AS orphan_rows, coalesce(sum(amount), 0)::DOUBLE AS spend_inr
    FROM {{activity_with_amounts}} ANTI JOIN crm_customers USING (customer_id)
    GROUP BY ALL
)
SELECT orphans.*, count(hub.customer_id) AS candidates,
    if(candidates = 1, any_value(hub.customer_id), NULL) AS matched_customer_id
FROM orphans
LEFT JOIN crm_customers AS hub ON lower(trim(hub.customer_id, ' ')) = lower(trim(orphans.customer_id, ' '))
GROUP BY orphans.customer_id, orphan_rows, spend_inr
