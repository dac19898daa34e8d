SELECT customer_id, customer_name, count(*) AS n_rows, sum(order_amount)::DECIMAL(22, 2) AS total_spend
FROM (FROM batch UNION ALL FROM batch) GROUP BY ALL
