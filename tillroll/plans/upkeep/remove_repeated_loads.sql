SELECT *, count(*) AS copies FROM customer_orders GROUP BY ALL
