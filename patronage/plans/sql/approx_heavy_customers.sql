SELECT customer_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM {{unified_activity}}
GROUP BY customer_id
QUALIFY 1000 * approx_rows >= total_rows
