WITH previous AS (
    FROM good_snapshots WHERE customer_id IS NOT NULL AND delivered_on = (SELECT max(delivered_on) FROM customer_snapshots)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
)
SELECT customer_id, CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.customer_name AS old_name, n.customer_name AS new_name, o.email AS old_email, n.email AS new_email,
       o.signup_date AS old_signup_date, n.signup_date AS new_signup_date
FROM previous o FULL JOIN current_customers n USING (customer_id)
WHERE o.row_no IS NULL OR n.row_no IS NULL OR o.customer_name IS DISTINCT FROM n.customer_name
   OR o.email IS DISTINCT FROM n.email OR o.signup_date IS DISTINCT FROM n.signup_date
