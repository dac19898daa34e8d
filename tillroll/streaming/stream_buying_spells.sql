WITH dated AS (FROM good_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
starts AS (
    SELECT customer_id, order_date AS first_date FROM (SELECT DISTINCT customer_id, order_date FROM dated)
    QUALIFY coalesce(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) > 7, true)
)
SELECT dated.customer_id, first_date, max(order_date) AS last_date, count(*) AS n_orders,
       coalesce(sum(order_amount), 0)::DECIMAL(22, 2) AS spend
FROM dated ASOF JOIN starts ON dated.customer_id = starts.customer_id AND order_date >= first_date
GROUP BY ALL
