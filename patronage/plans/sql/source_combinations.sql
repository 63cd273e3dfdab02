WITH used AS (
    SELECT coalesce(string_agg(DISTINCT source, '+' ORDER BY source), 'none') AS source_set,
        count(DISTINCT source) AS source_diversity,
        coalesce(sum(amount), 0) AS spend
    FROM crm_customers LEFT JOIN {{activity_with_amounts}} USING (customer_id)
    GROUP BY customer_id
)
SELECT source_set, source_diversity, count(*) AS customers, sum(spend)::DOUBLE AS total_spend_inr
FROM used
GROUP BY ALL
