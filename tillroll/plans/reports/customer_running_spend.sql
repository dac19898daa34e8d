SELECT customer_id, order_date, day_spend,
       sum(day_spend) OVER (in_time RANGE INTERVAL 89 DAYS PRECEDING)::DECIMAL(22, 2) AS spend_90d,
       sum(day_spend) OVER in_time::DECIMAL(22, 2) AS spend_to_date,
       (order_date - lag(order_date) OVER in_time)::INTEGER AS days_since_previous
FROM (
    SELECT customer_id, order_date, coalesce(sum(order_amount), 0)::DECIMAL(22, 2) AS day_spend
    FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
