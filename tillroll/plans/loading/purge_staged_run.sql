SELECT source, strftime(delivered_on, '%Y%m%dT000000') AS run_tag, count(*) AS n_rows,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (
    SELECT 'customers' AS source, delivered_on, row_no FROM customer_snapshots
    UNION ALL
    SELECT 'orders', delivered_on, row_no FROM order_feed
)
WHERE delivered_on IS DISTINCT FROM (SELECT max(delivered_on) FROM customer_snapshots)
GROUP BY ALL
