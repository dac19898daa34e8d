WITH deliveries AS (
    SELECT delivered_on, row_number() OVER (ORDER BY delivered_on) AS n FROM (SELECT DISTINCT delivered_on FROM customer_snapshots)
),
listed AS (
    FROM good_snapshots JOIN deliveries USING (delivered_on) WHERE customer_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id, delivered_on)
),
spans AS (
    SELECT customer_id, customer_name, email, signup_date, min(delivered_on) AS valid_from, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY customer_id, customer_name, email, signup_date ORDER BY n) AS run FROM listed)
    GROUP BY customer_id, customer_name, email, signup_date, run
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from)::INTEGER AS version,
       customer_name, email, signup_date, valid_from, delivered_on AS valid_to
FROM spans LEFT JOIN deliveries ON n = last_n + 1
