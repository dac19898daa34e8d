SELECT order_month,
       row_number() OVER (month ORDER BY total_spend DESC NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST)::INTEGER AS place,
       customer_id, customer_name, total_spend, total_spend::DOUBLE / nullif(sum(total_spend) OVER month, 0)::DOUBLE AS share
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, customer_id, customer_name, sum(order_amount)::DECIMAL(22, 2) AS total_spend
    FROM customer_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
WINDOW month AS (PARTITION BY order_month)
QUALIFY place <= 10
