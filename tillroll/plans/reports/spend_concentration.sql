SELECT customer_id, place, total_spend, cumulative_spend, cumulative_spend::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN cumulative_spend - total_spend < 0.8 * everything THEN 'A'
            WHEN cumulative_spend - total_spend < 0.95 * everything THEN 'B' ELSE 'C' END AS tier
FROM (
    SELECT *, row_number() OVER best_first AS place, sum(total_spend) OVER best_first::DECIMAL(22, 2) AS cumulative_spend,
           sum(total_spend) OVER ()::DECIMAL(22, 2) AS everything
    FROM (SELECT customer_id, sum(order_amount)::DECIMAL(22, 2) AS total_spend FROM customer_orders WHERE customer_id IS NOT NULL GROUP BY ALL)
    WHERE total_spend > 0
    WINDOW best_first AS (ORDER BY total_spend DESC, customer_id)
)
