WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS gap
    FROM product_events
), numbered AS (
    SELECT *, sum(if(gap > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS visit
    FROM gaps
)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS event_count, count(*) FILTER (event_type = 'add_to_cart') AS cart_adds
FROM numbered
GROUP BY customer_id, visit
