WITH lines AS (
    SELECT DISTINCT line_id, if(json_valid(log_line), log_line, '{}') AS line FROM run_log
), fields AS (
    SELECT line_id, line ->> '$.timestamp' AS stamp,
        if(json_type(line, '$.event_type') = 'VARCHAR', line ->> '$.event_type', NULL) AS event_type,
        if(json_type(line, '$.run_id') = 'VARCHAR', line ->> '$.run_id', NULL) AS run_id,
        if(json_type(line, '$.step') = 'VARCHAR', line ->> '$.step', NULL) AS step,
        if(json_type(line, '$.row_count') LIKE '%BIGINT', try_cast(line ->> '$.row_count' AS BIGINT), NULL)
            AS row_count,
        if(json_type(line, '$.error') = 'VARCHAR', line ->> '$.error', NULL) AS error,
        if(json_type(line, '$.reason') = 'VARCHAR', line ->> '$.reason', NULL) AS reason,
        if(json_type(line, '$.detail') = 'VARCHAR', line ->> '$.detail', NULL) AS detail,
        if(json_type(line, '$.resume') = 'BOOLEAN', (line ->> '$.resume') = 'true', NULL) AS resume,
        if(
            json_type(line, '$.steps_to_skip') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(line, '$.steps_to_skip[*]')),
            line ->> '$.steps_to_skip[*]',
            NULL
        ) AS steps_to_skip
    FROM lines
), timed AS (
    SELECT timezone('UTC', try_cast(stamp AS TIMESTAMPTZ)) AS logged_at, * EXCLUDE (stamp)
    FROM fields
    WHERE regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        AND logged_at IS NOT NULL AND event_type IS NOT NULL
)
SELECT line_id, logged_at IS NOT NULL AS is_valid, timed.* EXCLUDE (line_id)
FROM lines LEFT JOIN timed USING (line_id)
