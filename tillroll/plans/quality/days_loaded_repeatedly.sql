SELECT order_date, count(*) AS n_rows, count(*) FILTER (copy > 1) AS extra_rows,
       coalesce(sum(order_amount) FILTER (copy > 1), 0)::DECIMAL(22, 2) AS extra_amount,
       2 * count(*) FILTER (copy = 2) > count(*) FILTER (copy = 1) AS reloaded
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, customer_name, signup_date, order_id, order_date, item, quantity, unit_price, order_amount) AS copy
    FROM customer_orders
)
GROUP BY order_date HAVING max(copy) > 1
