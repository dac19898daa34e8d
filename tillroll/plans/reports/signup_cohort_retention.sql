WITH members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_orders WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_buyers, count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(order_amount), 0)::DECIMAL(22, 2) AS revenue
FROM customer_orders JOIN members USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
