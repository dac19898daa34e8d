SELECT customer_id, count(*) AS n_rows, sum(order_amount)::DECIMAL(22, 2) AS total_amount FROM loaded GROUP BY ALL
