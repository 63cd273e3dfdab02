SELECT (3 - grouping(rfm_segment) - grouping(product_category) - grouping(channel))::INT AS detail_level,
    rfm_segment, product_category, channel,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS customers, sum(amount)::DOUBLE AS revenue_inr
FROM customer_transactions JOIN {{current_scores}} USING (customer_id)
WHERE transaction_date >= back_6
GROUP BY ROLLUP (rfm_segment, product_category, channel)
HAVING count(*) > 0
