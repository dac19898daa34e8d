SELECT order_id, order_date, item, unit_price, median_price,
       CASE WHEN unit_price > 10 * median_price THEN 'high' ELSE 'low' END AS direction
FROM customer_orders JOIN (
    SELECT item, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM customer_orders WHERE unit_price IS NOT NULL GROUP BY item
) USING (item)
WHERE median_price > 0 AND (unit_price > 10 * median_price OR 10 * unit_price < median_price)
