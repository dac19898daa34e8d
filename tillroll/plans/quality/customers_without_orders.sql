SELECT customer_id, email, signup_date, count(*) OVER customer AS n_listed
FROM checked_customers ANTI JOIN customer_orders USING (customer_id) ANTI JOIN order_feed USING (customer_id)
WHERE origin = 'feed' AND customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY checked_customers.row_no = max(checked_customers.row_no) OVER customer
