WITH latest AS (
    SELECT cohort_month, cohort_size, month_offset, retained_customers, retention_pct,
        pct_point_change_vs_prev_month
    FROM {{results_after_load}}
    WHERE cohort_month IS NOT NULL
)
SELECT latest.*,
    CASE
        WHEN earlier.cohort_size IS NULL THEN 'inserted'
        WHEN latest IS DISTINCT FROM earlier THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM latest LEFT JOIN {{cohort_retention}} AS earlier USING (cohort_month, month_offset)
