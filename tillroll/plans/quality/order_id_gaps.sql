SELECT (before + 1)::BIGINT AS gap_from, (order_id - 1)::BIGINT AS gap_to, (order_id - before - 1)::DECIMAL(20, 0) AS n_missing
FROM (
    SELECT order_id::HUGEINT AS order_id, lag(order_id) OVER (ORDER BY order_id)::HUGEINT AS before
    FROM (SELECT order_id FROM customer_orders UNION SELECT order_id FROM order_feed) WHERE order_id IS NOT NULL
)
WHERE order_id - before > 1
