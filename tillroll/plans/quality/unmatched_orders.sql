SELECT customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_id'
            WHEN customer_id IN (SELECT customer_id FROM customer_feed) THEN 'bad_row'
            WHEN customer_id IN (SELECT customer_id FROM customer_snapshots) THEN 'dropped'
            ELSE 'unknown' END AS reason,
       n_orders, first_delivered_on, total_amount
FROM (
    SELECT customer_id, count(*) AS n_orders, min(delivered_on) AS first_delivered_on, sum(order_amount)::DECIMAL(22, 2) AS total_amount
    FROM good_orders ANTI JOIN good_customers USING (customer_id) GROUP BY ALL
)
