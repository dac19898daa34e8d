SELECT order_id, n_versions, (b.delivered_on - a.delivered_on)::INTEGER AS days_later,
       concat_ws(',', CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
                      CASE WHEN a.order_date IS DISTINCT FROM b.order_date THEN 'order_date' END,
                      CASE WHEN a.item IS DISTINCT FROM b.item THEN 'item' END,
                      CASE WHEN a.quantity IS DISTINCT FROM b.quantity THEN 'quantity' END,
                      CASE WHEN a.unit_price IS DISTINCT FROM b.unit_price THEN 'unit_price' END,
                      CASE WHEN a.order_amount IS DISTINCT FROM b.order_amount THEN 'order_amount' END) AS changed_columns,
       (coalesce(b.order_amount, 0) - coalesce(a.order_amount, 0))::DECIMAL(22, 2) AS amount_change
FROM (SELECT order_id, count(*) AS n_versions, min(row_no) AS first_row, max(row_no) AS last_row FROM good_orders GROUP BY ALL)
JOIN good_orders a USING (order_id)
JOIN good_orders b USING (order_id)
WHERE a.row_no = first_row AND b.row_no = last_row AND changed_columns <> ''
