-- What the raw text of the feeds means. These named queries precede every job's statement.
markers AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS marker
),
raw_customers AS (
    SELECT 'feed' AS origin, row_no, NULL::DATE AS delivered_on, customer_id::VARCHAR AS customer_id, customer_name, email, signup_date
    FROM customer_feed
    UNION ALL
    SELECT 'snapshots', row_no, delivered_on, customer_id::VARCHAR, customer_name, email, signup_date FROM customer_snapshots
    UNION ALL
    SELECT 'csv', row_no, NULL, field['customer_id'], field['customer_name'], field['email'], field['signup_date']
    FROM loadable_records WHERE source = 'customers'
),
raw_orders AS (
    SELECT 'feed' AS origin, row_no, delivered_on, order_id::VARCHAR AS order_id, customer_id::VARCHAR AS customer_id,
           order_date, item, quantity, unit_price
    FROM order_feed
    UNION ALL
    SELECT 'csv', row_no, NULL, field['order_id'], field['customer_id'], field['order_date'], field['item'],
           field['quantity'], field['unit_price']
    FROM loadable_records WHERE source = 'orders'
),
-- Every text that is a date, with its day.
dates AS (
    SELECT text, day, NOT contains(text, '/') AS year_first
    FROM (
        SELECT text, CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                THEN try_strptime(text[:10], '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
        END::DATE AS day
        FROM (SELECT signup_date AS text FROM raw_customers UNION SELECT order_date FROM raw_orders)
    )
    WHERE year(day) BETWEEN 1678 AND 2261
),
-- Every text that is a number, with its value.
numbers AS (
    SELECT text, trim(text)::DOUBLE AS value, try_cast(trim(text) AS DECIMAL(10, 2)) AS price
    FROM (SELECT quantity AS text FROM raw_orders UNION SELECT unit_price FROM raw_orders)
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
),
-- Every text that is an id.
ids AS (
    SELECT text, try_cast(trim(text) AS BIGINT) AS id
    FROM (SELECT customer_id AS text FROM raw_customers UNION SELECT unnest([order_id, customer_id]) FROM raw_orders)
    WHERE regexp_full_match(text, ' *[+-]?\d+ *')
),
checked_customers AS (
    SELECT origin, row_no, delivered_on, ids.id AS customer_id,
           CASE WHEN customer_name NOT IN (FROM markers) THEN array_to_string(list_transform(
               regexp_extract_all(customer_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
               lambda run: upper(run[1]) || lower(run[2:])), '') END AS customer_name,
           CASE WHEN email NOT IN (FROM markers) THEN email END AS email,
           dates.day AS signup_date,
           CASE WHEN dates.day IS NULL AND raw.signup_date NOT IN (FROM markers) THEN 'not_a_date' END AS date_fault,
           (dates.day IS NOT NULL OR coalesce(raw.signup_date, '') IN (FROM markers))
               AND (ids.id IS NOT NULL OR coalesce(raw.customer_id, '') IN (FROM markers)) AS good
    FROM raw_customers raw
    LEFT JOIN dates ON dates.text = raw.signup_date
    LEFT JOIN ids ON ids.text = raw.customer_id
),
read_orders AS (
    SELECT origin, row_no, delivered_on, own.id AS order_id, buyer.id AS customer_id, dates.day AS order_date,
           CASE WHEN item NOT IN (FROM markers) THEN item END AS item,
           try_cast(q.value AS INTEGER) AS quantity, p.price AS unit_price,
           q.value * p.value * 100 AS cents,
           CASE WHEN dates.day IS NULL AND raw.order_date NOT IN (FROM markers) THEN 'not_a_date' END AS date_fault,
           CASE WHEN coalesce(raw.quantity, '') IN (FROM markers) THEN NULL
                WHEN q.value IS NULL THEN 'not_a_number'
                WHEN q.value <> floor(q.value) THEN 'fraction'
                WHEN q.value NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow' END AS quantity_fault,
           CASE WHEN coalesce(raw.unit_price, '') IN (FROM markers) THEN NULL
                WHEN p.value IS NULL THEN 'not_a_number'
                WHEN p.price IS NULL THEN 'overflow' END AS price_fault,
           (own.id IS NOT NULL OR coalesce(raw.order_id, '') IN (FROM markers))
               AND (buyer.id IS NOT NULL OR coalesce(raw.customer_id, '') IN (FROM markers)) AS good_ids
    FROM raw_orders raw
    LEFT JOIN dates ON dates.text = raw.order_date
    LEFT JOIN numbers q ON q.text = raw.quantity
    LEFT JOIN numbers p ON p.text = raw.unit_price
    LEFT JOIN ids own ON own.text = raw.order_id
    LEFT JOIN ids buyer ON buyer.text = raw.customer_id
),
checked_orders AS (
    SELECT *,
           try_cast(try_cast(CASE WHEN abs(cents - trunc(cents)) = 0.5 THEN 2 * round(cents / 2) ELSE round(cents) END
                             AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS order_amount,
           CASE WHEN quantity_fault IS NULL AND price_fault IS NULL AND cents IS NOT NULL AND order_amount IS NULL
                THEN 'overflow' END AS amount_fault,
           good_ids AND coalesce(date_fault, quantity_fault, price_fault, amount_fault) IS NULL AS good
    FROM read_orders
),
good_customers AS (
    SELECT row_no, customer_id, customer_name, email, signup_date FROM checked_customers WHERE good AND origin = 'feed'
),
good_snapshots AS (
    SELECT row_no, delivered_on, customer_id, customer_name, email, signup_date FROM checked_customers WHERE good AND origin = 'snapshots'
),
good_orders AS (
    SELECT row_no, delivered_on, order_id, customer_id, order_date, item, quantity, unit_price, order_amount
    FROM checked_orders WHERE good AND origin = 'feed'
),
-- Each customer's last good row in the current file.
current_customers AS (
    FROM good_customers WHERE customer_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
),
-- The rows that one load of the feed appends, and the warehouse after it.
delivered_batch AS (
    SELECT delivered_on, o.customer_id, customer_name, signup_date, order_id, order_date, item, quantity, unit_price, order_amount
    FROM good_orders o LEFT JOIN good_customers c ON o.customer_id = c.customer_id
),
batch AS (SELECT * EXCLUDE (delivered_on) FROM delivered_batch),
loaded AS (FROM customer_orders UNION ALL BY NAME FROM batch)
