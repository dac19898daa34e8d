SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) FILTER (old) AS old_rows,
       count(*) FILTER (NOT old) AS added_rows, sum(order_amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT *, true AS old FROM customer_orders UNION ALL BY NAME SELECT *, false AS old FROM batch)
GROUP BY ALL
