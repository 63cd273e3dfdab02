WITH kept AS (
    SELECT activity_change_pct AS change, went_silent FROM {{scores_90_days_ago}} WHERE change IS NOT NULL
), sizes AS (
    SELECT count(*) FILTER (went_silent) AS churned, count(*) FILTER (NOT went_silent) AS stayed, count(*) AS n
    FROM kept
), pairs AS (
    SELECT coalesce(sum((sign(stayer.change - leaver.change) + 1) / 2), 0) AS u_statistic
    FROM kept AS leaver, kept AS stayer
    WHERE leaver.went_silent AND NOT stayer.went_silent
), ties AS (
    SELECT sum(t * t * t - t) AS tie_term FROM (SELECT count(*) AS t FROM kept GROUP BY change)
)
SELECT churned, stayed, u_statistic, u_statistic / nullif(churned * stayed, 0) AS effect_size,
    (u_statistic - churned * stayed / 2)
        / nullif(sqrt(churned * stayed / 12 * (n + 1 - tie_term / nullif(n * (n - 1), 0))), 0) AS z_score
FROM sizes, pairs, ties
