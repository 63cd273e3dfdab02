WITH started AS (
    SELECT step_name, date_trunc('month', started_at)::DATE AS run_month, status,
        if(status = 'COMPLETED', (epoch_us(completed_at) - epoch_us(started_at)) / 1000000, NULL) AS seconds
    FROM run_checkpoints
    WHERE started_at IS NOT NULL
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY step_name, run_month, seconds IS NULL ORDER BY seconds) AS share
    FROM started
)
SELECT step_name, run_month, count(*) AS runs,
    count(*) FILTER (status = 'COMPLETED') AS completed, count(*) FILTER (status = 'FAILED') AS failed,
    failed / runs AS failure_rate,
    min(seconds) FILTER (share >= 0.5) AS median_seconds, min(seconds) FILTER (share >= 0.95) AS p95_seconds
FROM ranked
GROUP BY step_name, run_month
