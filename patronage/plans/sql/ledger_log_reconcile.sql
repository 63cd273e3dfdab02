WITH statuses(event_type, status) AS (
    VALUES ('step_started', 'RUNNING'), ('step_completed', 'COMPLETED'), ('step_failed', 'FAILED')
), logged AS (
    SELECT run_id, step AS step_name, status, row_count
    FROM {{run_log_read}} JOIN statuses USING (event_type)
    WHERE run_id IS NOT NULL AND step IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY run_id, step)
)
SELECT run_id, step_name, ledger.status AS ledger_status, logged.status AS log_status,
    CASE
        WHEN ledger_status IS NULL THEN 'not_in_ledger'
        WHEN log_status IS NULL THEN 'not_in_log'
        WHEN ledger_status <> log_status THEN 'status_differs'
        WHEN log_status = 'COMPLETED' AND ledger.row_count IS DISTINCT FROM logged.row_count
            THEN 'row_count_differs'
    END AS finding
FROM {{ledger_upsert}} AS ledger FULL JOIN logged USING (run_id, step_name)
WHERE finding IS NOT NULL
