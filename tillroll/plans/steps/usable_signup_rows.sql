SELECT * FROM customer_feed WHERE customer_id <> 0 AND signup_date <> ''
