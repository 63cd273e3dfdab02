WITH scoring AS (SELECT customer_id, day, false AS corrected FROM crm_customers, {{latest_day}})
SELECT * FROM {{scores_by_day}}
