SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_rows,
       count(*) FILTER (difference <> 0) AS n_different, count(*) FILTER (abs(difference) > slack) AS n_unexplained,
       sum(order_amount)::DECIMAL(22, 2) AS booked,
       coalesce(sum(difference) FILTER (abs(difference) <= slack), 0)::DECIMAL(22, 2) AS rounding
FROM (
    SELECT *, order_amount - quantity * unit_price::DECIMAL(24, 2) AS difference, 0.005 * (abs(quantity::BIGINT) + 1) AS slack
    FROM customer_orders
)
WHERE difference IS NOT NULL
GROUP BY ALL
