WITH events(status, event_type, json_keys) AS (
    VALUES ('RUNNING', 'step_started', 'event_type,run_id,step,timestamp'),
        ('COMPLETED', 'step_completed', 'event_type,row_count,run_id,step,timestamp'),
        ('FAILED', 'step_failed', 'error,event_type,run_id,step,timestamp')
)
SELECT replace(strftime(written_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp_text,
    event_type, run_id, step_name AS step,
    if(status = 'COMPLETED', row_count, NULL) AS row_count, if(status = 'FAILED', error_message, NULL) AS error,
    json_keys
FROM (SELECT DISTINCT * FROM checkpoint_writes) JOIN events USING (status)
