SELECT max(activity_date) AS day FROM {{unified_activity}}
