SELECT o.row_no, order_id, o.customer_id, snapshot_on, customer_name, signup_date, order_amount
FROM (
    SELECT *, (SELECT max(s.delivered_on) FROM customer_snapshots s WHERE s.delivered_on <= g.delivered_on) AS snapshot_on
    FROM good_orders g
) o
LEFT JOIN good_snapshots c ON o.customer_id = c.customer_id AND c.delivered_on = snapshot_on
