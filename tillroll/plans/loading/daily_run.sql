SELECT row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST)::INTEGER AS place, *
FROM (SELECT customer_id, customer_name, sum(order_amount)::DECIMAL(22, 2) AS total_spend FROM loaded GROUP BY ALL)
QUALIFY place <= 10
