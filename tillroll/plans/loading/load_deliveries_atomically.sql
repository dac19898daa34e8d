WITH runs AS (
    SELECT delivered_on, count(*) AS n_rows, count(*) FILTER (NOT good) AS n_bad FROM checked_orders WHERE origin = 'feed' GROUP BY ALL
),
added AS (
    SELECT delivered_on, count(*) AS n, sum(order_amount) AS amount
    FROM delivered_batch JOIN runs USING (delivered_on) WHERE n_bad = 0 GROUP BY ALL
)
SELECT delivered_on, n_rows, n_bad, n_bad = 0 AS loaded, coalesce(n, 0) AS rows_loaded,
       coalesce(amount, 0)::DECIMAL(22, 2) AS amount_loaded, sum(coalesce(n, 0)) OVER (ORDER BY delivered_on)::BIGINT AS target_rows
FROM runs LEFT JOIN added USING (delivered_on)
