WITH offences(table_name, column_name, bad_value) AS (
    SELECT 'crm_customers', 'segment', segment
    FROM crm_customers WHERE segment NOT IN ('enterprise', 'smb', 'individual')
    UNION ALL SELECT 'customer_transactions', 'channel', channel
    FROM customer_transactions WHERE channel NOT IN ('web', 'mobile', 'store')
    UNION ALL SELECT 'social_engagement', 'platform', platform
    FROM social_engagement WHERE platform NOT IN ('instagram', 'twitter', 'linkedin')
    UNION ALL SELECT 'social_engagement', 'engagement_type', engagement_type
    FROM social_engagement WHERE engagement_type NOT IN ('like', 'comment', 'share')
    UNION ALL SELECT 'support_interactions', 'channel', channel
    FROM support_interactions WHERE channel NOT IN ('email', 'chat', 'phone')
    UNION ALL SELECT 'support_interactions', 'resolved', resolved::VARCHAR
    FROM support_interactions WHERE resolved NOT IN (0, 1)
    UNION ALL SELECT 'support_interactions', 'csat_score', csat_score::VARCHAR
    FROM support_interactions WHERE csat_score NOT BETWEEN 1 AND 5
)
SELECT *, count(*) AS row_count FROM offences GROUP BY ALL
