WITH judged AS (
    SELECT *, coalesce(malformation, if(
        is_stored OR record_id > min(record_id) OVER (PARTITION BY batch_id, target_table, record_key, malformation),
        'duplicate_key',
        NULL
    )) AS fault
    FROM {{screened_records}}
), flagged AS (
    SELECT *, fault IS NULL AND target_table <> 'crm_customers'
        AND field_values[2] NOT IN (SELECT customer_id FROM crm_customers)
        AND NOT EXISTS (
            SELECT 1 FROM judged AS customer
            WHERE customer.batch_id = judged.batch_id AND customer.record_key = judged.field_values[2]
                AND customer.target_table = 'crm_customers' AND customer.fault IS NULL
        ) AS is_orphan
    FROM judged
)
SELECT batch_id, count(*) AS records, count(fault) AS faulty_records,
    first(fault ORDER BY record_id) FILTER (fault IS NOT NULL) AS first_fault,
    count(*) FILTER (is_orphan) AS orphan_records, if(faulty_records = 0, 'accepted', 'refused') AS verdict
FROM flagged
GROUP BY batch_id
