SELECT event_id, cart.customer_id, event_timestamp::DATE AS cart_date,
    min(transaction_date) AS purchase_date, count(transaction_id) > 0 AS converted
FROM product_events AS cart
LEFT JOIN customer_transactions AS purchase
    ON purchase.customer_id = cart.customer_id AND amount > 0
    AND transaction_date - event_timestamp::DATE BETWEEN 0 AND 7
WHERE event_type = 'add_to_cart'
GROUP BY ALL
