SELECT row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST) AS place, *
FROM (
    SELECT customer_id, customer_name, count(*) AS n_rows, sum(order_amount)::DECIMAL(22, 2) AS total_spend
    FROM customer_orders GROUP BY ALL
)
