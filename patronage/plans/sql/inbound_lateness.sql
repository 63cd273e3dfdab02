WITH delays AS (
    SELECT *, (received_at::DATE - activity_date)::INT AS delay FROM {{loaded_activity}}
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY target_table ORDER BY delay) AS share FROM delays
)
SELECT target_table, count(*) AS records, count(*) FILTER (delay > 0) AS late_records,
    count(*) FILTER (last_day(activity_date) < received_at::DATE) AS earlier_month_records,
    min(delay) FILTER (share >= 0.5) AS median_days, min(delay) FILTER (share >= 0.95) AS p95_days,
    max(delay) AS max_days
FROM ranked
GROUP BY ALL
