SELECT order_id, strftime(signup_date, '%Y-%m-%d') AS signup_date, strftime(order_date, '%Y-%m-%d') AS order_date,
       unit_price::VARCHAR AS unit_price, order_amount::VARCHAR AS order_amount
FROM customer_orders
