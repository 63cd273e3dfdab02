SELECT run_id,
    count(*) FILTER (event_type = 'step_started') AS step_starts,
    count(*) FILTER (event_type = 'step_failed') AS failures,
    count(*) FILTER (event_type = 'resume_started') AS resumes,
    count(DISTINCT step) FILTER (event_type = 'step_completed') AS steps_completed,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    CASE
        WHEN steps_completed >= 4 THEN 'finished'
        WHEN arg_max(event_type, line_id) = 'step_failed' THEN 'failed'
        ELSE 'open'
    END AS run_state
FROM {{run_log_read}}
WHERE run_id IS NOT NULL
GROUP BY run_id
