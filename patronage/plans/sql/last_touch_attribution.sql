WITH touches AS (SELECT DISTINCT * FROM {{unified_activity}} WHERE source <> 'transaction')
SELECT transaction_id, purchase.customer_id, transaction_date, amount::DOUBLE AS amount_inr,
    source AS touch_source, activity_date AS touch_date, (transaction_date - activity_date)::INT AS days_before
FROM customer_transactions AS purchase
LEFT JOIN touches
    ON touches.customer_id = purchase.customer_id
    AND activity_date BETWEEN transaction_date - 30 AND transaction_date
WHERE amount > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY activity_date DESC, list_position(['web_session', 'event', 'social', 'support'], source)
)
