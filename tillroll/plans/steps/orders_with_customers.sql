SELECT o.customer_id, o.* EXCLUDE (customer_id), customer_name, signup_date
FROM good_orders o LEFT JOIN good_customers c ON o.customer_id = c.customer_id
