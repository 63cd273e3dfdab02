-- Needs members(customer_id, label, cohort_month). Shares are in tenths of a percent.
WITH cells AS (
    SELECT label, cohort_month, count(*) AS cohort_size, month_offset::INT AS month_offset,
        count(activity_month) AS retained_customers
    FROM members
    CROSS JOIN range(13) AS offsets(month_offset)
    LEFT JOIN {{monthly_activity}} AS active
        ON active.customer_id = members.customer_id
        AND activity_month = cohort_month + to_months(month_offset::INT)
    GROUP BY ALL
)
SELECT *, round(1000 * retained_customers / cohort_size) AS share FROM cells WHERE cohort_size >= 5
