WITH columns AS (
    SELECT 'customers' AS source, unnest(['customer_id', 'customer_name', 'email', 'signup_date']) AS column_name
    UNION ALL
    SELECT 'orders', unnest(['order_id', 'customer_id', 'order_date', 'item', 'quantity', 'unit_price'])
),
fields AS (
    SELECT 'customers' AS source, row_no, unnest(['customer_id', 'customer_name', 'email', 'signup_date']) AS column_name,
           unnest([customer_id::VARCHAR, customer_name, email, signup_date]) AS value
    FROM customer_feed
    UNION ALL
    SELECT 'orders', row_no, unnest(['order_id', 'customer_id', 'order_date', 'item', 'quantity', 'unit_price']),
           unnest([order_id::VARCHAR, customer_id::VARCHAR, order_date, item, quantity, unit_price])
    FROM order_feed
)
SELECT source, column_name, count(row_no) AS n_rows, count(row_no) - count(value) AS n_null, count(marker) AS n_marked,
       count(DISTINCT value) FILTER (marker IS NULL) AS n_distinct,
       max(length(value)) FILTER (marker IS NULL AND column_name NOT IN ('customer_id', 'order_id'))::INTEGER AS max_chars
FROM columns LEFT JOIN fields USING (source, column_name) LEFT JOIN markers ON marker = value
GROUP BY ALL
