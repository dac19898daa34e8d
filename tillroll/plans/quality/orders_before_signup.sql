SELECT row_no, order_id, customer_id, order_date, signup_date, (signup_date - order_date)::INTEGER AS days_early
FROM good_orders JOIN (SELECT customer_id, min(signup_date) AS signup_date FROM good_customers GROUP BY ALL) USING (customer_id)
WHERE order_date < signup_date
