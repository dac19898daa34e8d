SELECT stored.* REPLACE (coalesce(c.customer_name, stored.customer_name) AS customer_name,
                         coalesce(c.signup_date, stored.signup_date) AS signup_date),
       c.customer_name IS NOT NULL OR c.signup_date IS NOT NULL AS repaired
FROM customer_orders stored
LEFT JOIN current_customers c
    ON c.customer_id = CASE WHEN stored.customer_name IS NULL AND stored.signup_date IS NULL THEN stored.customer_id END
