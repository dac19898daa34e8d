SELECT row_no, delivered_on, order_id, customer_id,
       CASE WHEN order_date NOT IN (FROM markers) THEN order_date END AS order_date,
       CASE WHEN item NOT IN (FROM markers) THEN item END AS item,
       CASE WHEN quantity NOT IN (FROM markers) THEN quantity END AS quantity,
       CASE WHEN unit_price NOT IN (FROM markers) THEN unit_price END AS unit_price
FROM order_feed
