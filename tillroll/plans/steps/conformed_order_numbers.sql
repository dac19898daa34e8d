SELECT row_no, CASE WHEN quantity_fault IS NULL THEN quantity END AS quantity, unit_price,
       coalesce(quantity_fault, price_fault) IS NOT NULL AS misfit
FROM read_orders
WHERE origin = 'feed'
