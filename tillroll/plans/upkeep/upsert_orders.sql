WITH latest AS (FROM good_orders WHERE order_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id))
SELECT *, 'kept' AS action FROM customer_orders stored WHERE NOT EXISTS (FROM latest WHERE latest.order_id = stored.order_id)
UNION ALL BY NAME
SELECT latest.customer_id, customer_name, signup_date, order_id, order_date, item, quantity, unit_price, order_amount,
       CASE WHEN order_id IN (SELECT order_id FROM customer_orders) THEN 'replaced' ELSE 'inserted' END AS action
FROM latest LEFT JOIN current_customers c ON latest.customer_id = c.customer_id
