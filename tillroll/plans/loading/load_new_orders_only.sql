SELECT o.customer_id, customer_name, signup_date, order_id, order_date, item, quantity, unit_price, order_amount
FROM (FROM good_orders WHERE order_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)) o
LEFT JOIN current_customers c ON o.customer_id = c.customer_id
WHERE NOT EXISTS (FROM customer_orders stored WHERE stored.order_id = o.order_id)
