SELECT month_offset, count(*) AS cohorts, sum(cohort_size)::BIGINT AS customers,
    sum(grid.retained_customers)::BIGINT AS retained_customers,
    round(1000 * sum(grid.retained_customers) / sum(cohort_size)) / 10 AS retention_pct
FROM {{cohort_retention}} AS grid
WHERE last_day(cohort_month + to_months(month_offset)) <= {{latest_day}}
GROUP BY month_offset
