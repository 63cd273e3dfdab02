SELECT threshold_pct::INT AS threshold_pct,
    count(*) FILTER (activity_change_pct <= threshold_pct) AS flagged,
    count(*) FILTER (activity_change_pct <= threshold_pct AND went_silent) AS flagged_churned,
    count(*) FILTER (activity_change_pct > threshold_pct) AS unflagged,
    count(*) FILTER (activity_change_pct > threshold_pct AND went_silent) AS unflagged_churned,
    flagged_churned / nullif(flagged, 0) / (nullif(unflagged_churned, 0) / unflagged) AS relative_risk
FROM range(-100, 0, 5) AS thresholds(threshold_pct) LEFT JOIN {{scores_90_days_ago}} ON true
GROUP BY thresholds.threshold_pct
