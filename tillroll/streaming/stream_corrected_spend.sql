SELECT customer_id, count(*) AS n_orders, sum(order_amount)::DECIMAL(22, 2) AS total_spend
FROM (FROM good_orders QUALIFY order_id IS NULL OR row_no = max(row_no) OVER (PARTITION BY order_id))
GROUP BY ALL
