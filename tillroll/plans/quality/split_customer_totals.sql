SELECT customer_id, n_names, latest_name, total_spend, largest_piece
FROM (
    SELECT customer_id, count(*) AS n_names, sum(piece)::DECIMAL(22, 2) AS total_spend, max(piece)::DECIMAL(22, 2) AS largest_piece
    FROM (SELECT customer_id, customer_name, sum(order_amount) AS piece FROM customer_orders GROUP BY ALL)
    GROUP BY ALL HAVING count(*) > 1
)
JOIN (
    SELECT customer_id, first(customer_name ORDER BY order_date DESC NULLS LAST, customer_name DESC) AS latest_name
    FROM customer_orders WHERE customer_name IS NOT NULL GROUP BY customer_id
) USING (customer_id)
