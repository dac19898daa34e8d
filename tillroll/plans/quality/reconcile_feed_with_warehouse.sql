SELECT f.order_id,
       CASE WHEN count(w.order_id) = 0 THEN 'absent'
            WHEN bool_and(w.customer_id IS NOT DISTINCT FROM f.customer_id AND w.order_date IS NOT DISTINCT FROM f.order_date
                          AND w.item IS NOT DISTINCT FROM f.item AND w.quantity IS NOT DISTINCT FROM f.quantity
                          AND w.unit_price IS NOT DISTINCT FROM f.unit_price) THEN 'equal'
            ELSE 'differs' END AS status,
       count(w.order_id) AS n_loaded, f.order_amount AS feed_amount, sum(w.order_amount)::DECIMAL(22, 2) AS loaded_amount
FROM (FROM good_orders WHERE order_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)) f
LEFT JOIN customer_orders w ON w.order_id = f.order_id
GROUP BY f.order_id, f.order_amount
