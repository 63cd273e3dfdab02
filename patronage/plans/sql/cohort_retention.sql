WITH members AS (
    SELECT customer_id, '' AS label, date_trunc('month', signup_date)::DATE AS cohort_month FROM crm_customers
), grid AS {{retention_cells}}
SELECT cell.cohort_month, cell.cohort_size, cell.month_offset, cell.retained_customers,
    cell.share / 10 AS retention_pct,
    round((1000 * cell.retained_customers - previous.share * cell.cohort_size) / cell.cohort_size)::BIGINT / 10
        AS pct_point_change_vs_prev_month
FROM grid AS cell
LEFT JOIN grid AS previous
    ON previous.cohort_month = cell.cohort_month AND previous.month_offset = cell.month_offset - 1
