WITH changes AS (
    SELECT target_table, 'stored' AS outcome FROM {{stored_keys}}
    UNION ALL SELECT target_table, outcome FROM {{judged_records}}
)
SELECT target_table AS table_name,
    count(*) FILTER (outcome = 'stored') AS rows_before,
    count(*) FILTER (outcome = 'loaded') AS rows_loaded,
    count(outcome) - rows_before - rows_loaded AS rows_rejected,
    rows_before + rows_loaded AS rows_after
FROM {{table_layouts}} LEFT JOIN changes USING (target_table)
GROUP BY target_table
