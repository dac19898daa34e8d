WITH dated AS (FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, ((SELECT max(order_date) FROM dated) - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_date) AS order_days, coalesce(sum(order_amount), 0)::DECIMAL(22, 2) AS total_spend
    FROM dated GROUP BY customer_id
)
