SELECT customer_id, activity_date, source FROM {{activity_with_amounts}}
