SELECT order_date, count(*) FILTER (NOT late) AS n_orders, coalesce(sum(order_amount) FILTER (NOT late), 0)::DECIMAL(22, 2) AS revenue,
       count(*) FILTER (late) AS n_late, coalesce(sum(order_amount) FILTER (late), 0)::DECIMAL(22, 2) AS late_amount
FROM (SELECT *, delivered_on - order_date > 7 AS late FROM good_orders WHERE order_date IS NOT NULL)
GROUP BY ALL
