-- Needs cutoffs(day).
WITH scoring AS (
    SELECT customer_id, day, false AS corrected FROM crm_customers JOIN cutoffs ON signup_date <= day
)
SELECT * FROM {{scores_by_day}}
