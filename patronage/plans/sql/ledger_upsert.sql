-- Applies each step's writes one after another.
WITH RECURSIVE writes AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, step_name ORDER BY write_id) AS turn
    FROM (SELECT DISTINCT * FROM checkpoint_writes WHERE status IN ('RUNNING', 'COMPLETED', 'FAILED'))
), states AS (
    SELECT *, 0 AS turn
    FROM run_checkpoints FULL JOIN (SELECT DISTINCT run_id, step_name FROM writes) USING (run_id, step_name)
    UNION ALL
    SELECT states.run_id, states.step_name,
        if(writes.status = 'RUNNING' OR states.status IS NOT NULL, writes.status, NULL),
        CASE writes.status WHEN 'COMPLETED' THEN writes.row_count WHEN 'FAILED' THEN states.row_count END,
        if(writes.status = 'RUNNING', written_at, started_at),
        if(writes.status = 'RUNNING', NULL, written_at),
        CASE writes.status WHEN 'FAILED' THEN writes.error_message WHEN 'COMPLETED' THEN states.error_message END,
        writes.turn
    FROM states JOIN writes USING (run_id, step_name)
    WHERE writes.turn = states.turn + 1
)
SELECT * EXCLUDE (turn)
FROM states
WHERE status IS NOT NULL
QUALIFY turn = max(turn) OVER (PARTITION BY run_id, step_name)
