SELECT * REPLACE (CASE WHEN NOT erased THEN customer_name END AS customer_name,
                  CASE WHEN NOT erased THEN signup_date END AS signup_date)
FROM (SELECT *, coalesce(customer_id IN (SELECT customer_id FROM erasure_requests), false) AS erased FROM customer_orders)
