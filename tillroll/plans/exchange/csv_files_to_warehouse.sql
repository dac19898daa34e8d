SELECT o.customer_id, customer_name, signup_date, order_id, order_date, item, quantity, unit_price, order_amount
FROM (FROM checked_orders WHERE good AND origin = 'csv') o
LEFT JOIN (FROM checked_customers WHERE good AND origin = 'csv') c ON o.customer_id = c.customer_id
