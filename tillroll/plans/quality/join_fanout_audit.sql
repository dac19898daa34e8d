SELECT customer_id, n_listed, n_names, count(row_no) AS n_orders, count(row_no) * (n_listed - 1) AS extra_rows,
       (coalesce(sum(order_amount), 0)::DECIMAL(22, 2) * (n_listed - 1)::INTEGER)::DECIMAL(22, 2) AS extra_amount
FROM (
    SELECT customer_id, count(*) AS n_listed, count(DISTINCT [customer_name]) AS n_names
    FROM good_customers WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
LEFT JOIN good_orders USING (customer_id)
GROUP BY customer_id, n_listed, n_names
