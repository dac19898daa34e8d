SELECT o.row_no, o.customer_id, c.row_no AS customer_row_no, customer_name,
       CASE WHEN c.delivered_on <= o.delivered_on THEN 0 ELSE c.delivered_on - o.delivered_on END::INTEGER AS days_waited
FROM good_orders o
LEFT JOIN good_snapshots c ON o.customer_id = c.customer_id AND abs(c.delivered_on - o.delivered_on) <= 30
QUALIFY row_number() OVER (
    PARTITION BY o.row_no ORDER BY c.delivered_on > o.delivered_on, abs(c.delivered_on - o.delivered_on), c.row_no DESC) = 1
