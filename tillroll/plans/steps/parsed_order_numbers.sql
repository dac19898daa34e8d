SELECT row_no, q.value AS quantity, p.value AS unit_price
FROM order_feed LEFT JOIN numbers q ON q.text = quantity LEFT JOIN numbers p ON p.text = unit_price
