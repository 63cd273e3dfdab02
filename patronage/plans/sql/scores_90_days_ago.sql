WITH cutoffs AS (SELECT day - 90 AS day FROM {{latest_day}})
SELECT * FROM {{scores_at_cutoffs}}
