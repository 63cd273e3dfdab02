WITH steps(step_name, step_order) AS (
    VALUES ('unification', 1), ('cohort_retention', 2), ('ltv_scoring', 3), ('churn_risk_score', 4)
)
SELECT run_id, step_name, step_order, status, step_order = min(step_order) OVER (PARTITION BY run_id) AS is_next
FROM (SELECT DISTINCT run_id FROM run_checkpoints)
CROSS JOIN steps
LEFT JOIN run_checkpoints USING (run_id, step_name)
WHERE status IS DISTINCT FROM 'COMPLETED'
