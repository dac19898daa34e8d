WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
customers AS (SELECT customer_id, min(month) AS first_month, list(month) AS months FROM active GROUP BY ALL),
standings AS (
    SELECT order_month, first_month, list_contains(months, order_month) AS now,
           list_contains(months, (order_month - INTERVAL 1 MONTH)::DATE) AS before
    FROM customers, (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS order_month FROM active)
)
SELECT order_month, count(*) FILTER (first_month = order_month) AS n_new, count(*) FILTER (now AND before) AS n_retained,
       count(*) FILTER (now AND NOT before AND first_month < order_month) AS n_returned, count(*) FILTER (before AND NOT now) AS n_lapsed
FROM standings GROUP BY ALL
