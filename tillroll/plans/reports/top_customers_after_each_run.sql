SELECT delivered_on,
       row_number() OVER (PARTITION BY delivered_on ORDER BY total_spend DESC NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST)::INTEGER AS place,
       customer_id, customer_name, total_spend
FROM (
    SELECT runs.delivered_on, customer_id, customer_name, sum(spend)::DECIMAL(22, 2) AS total_spend
    FROM (SELECT DISTINCT delivered_on FROM order_feed) runs
    JOIN (
        SELECT coalesce(delivered_on, '-infinity'::DATE) AS since, customer_id, customer_name, sum(order_amount) AS spend
        FROM (FROM customer_orders UNION ALL BY NAME FROM delivered_batch) GROUP BY ALL
    ) ON since <= runs.delivered_on
    GROUP BY ALL
)
QUALIFY place <= 10
