SELECT run_id, step_name, status, started_at
FROM run_checkpoints
WHERE status <> 'COMPLETED'
QUALIFY row_number() OVER (ORDER BY started_at DESC NULLS LAST, run_id, step_name) = 1
