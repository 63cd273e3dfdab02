WITH sent AS (
    SELECT field_values[1] AS customer_id, try_cast(field_values[2] AS DATE) AS signup_date,
        field_values[3] AS segment, field_values[4] AS region, field_values[5] AS acquisition_channel
    FROM inbound_records
    WHERE target_table = 'crm_customers' AND len(field_values) = 5 AND list_count(field_values) = 5
        AND regexp_full_match(field_values[2], '\d{4}-\d\d-\d\d') AND year(signup_date) > 0
    QUALIFY row_number() OVER (PARTITION BY field_values[1] ORDER BY record_id DESC) = 1
), changed AS (SELECT * FROM sent EXCEPT SELECT * FROM crm_customers)
SELECT *, if(customer_id IN (SELECT customer_id FROM crm_customers), 'updated', 'inserted') AS change_kind
FROM changed
UNION ALL SELECT *, 'unchanged' FROM crm_customers ANTI JOIN changed USING (customer_id)
