SELECT customer_id, count(*) FILTER (gone) AS rows_removed,
       coalesce(sum(order_amount) FILTER (gone), 0)::DECIMAL(22, 2) AS amount_removed,
       count(*) FILTER (NOT gone) AS rows_left,
       coalesce(sum(order_amount) FILTER (NOT gone), 0)::DECIMAL(22, 2) AS amount_left
FROM (
    SELECT customer_id, order_amount, false AS gone FROM customer_orders
    UNION ALL
    SELECT customer_id, order_amount,
           delivered_on IN (SELECT delivered_on FROM checked_orders WHERE origin = 'feed' AND NOT good)
    FROM delivered_batch
)
GROUP BY customer_id
