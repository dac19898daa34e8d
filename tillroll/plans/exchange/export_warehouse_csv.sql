SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM customer_orders
