SELECT ['month_item', 'month', 'item', 'all'][grouping(order_month, item) + 1] AS grain, order_month, item, count(*) AS n_orders,
       sum(quantity)::BIGINT AS units, sum(order_amount)::DECIMAL(22, 2) AS revenue, count(DISTINCT customer_id) AS n_buyers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM customer_orders)
GROUP BY CUBE (order_month, item)
