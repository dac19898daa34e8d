SELECT *, sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING)::DECIMAL(22, 2) AS revenue_7d,
       sum(revenue) OVER (ORDER BY order_date)::DECIMAL(22, 2) AS revenue_to_date
FROM (
    SELECT day AS order_date, count(o.order_date) AS n_orders, count(DISTINCT customer_id) AS n_buyers,
           coalesce(sum(order_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM customer_orders)
    LEFT JOIN customer_orders o ON o.order_date = day
    GROUP BY day
)
