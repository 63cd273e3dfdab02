WITH lifetimes AS {{customer_lifetimes}},
steps AS (
    SELECT step.segment, step.lifetime_days, count(*) AS at_risk,
        count(*) FILTER (has_left AND lifetimes.lifetime_days = step.lifetime_days) AS churned
    FROM (SELECT DISTINCT segment, lifetime_days FROM lifetimes WHERE has_left) AS step
    JOIN lifetimes ON lifetimes.segment = step.segment AND lifetimes.lifetime_days >= step.lifetime_days
    GROUP BY step.segment, step.lifetime_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY lifetime_days) AS survival FROM steps
