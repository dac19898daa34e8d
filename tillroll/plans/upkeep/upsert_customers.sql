SELECT customer_id, customer_name, email, signup_date, min(delivered_on) OVER customer AS first_seen,
       bool_or(delivered_on IS NULL) OVER customer AS in_current_file
FROM (FROM good_snapshots UNION ALL BY NAME FROM good_customers)
WHERE customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_on DESC NULLS FIRST, row_no DESC) = 1
