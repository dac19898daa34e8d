-- How the branch shops' records split into fields. These named queries precede every job's statement.
records AS (
    SELECT 'customers' AS source, *, ['customer_id', 'customer_name', 'signup_date'] AS required FROM customer_csv
    UNION ALL
    SELECT 'orders', *, ['order_id', 'customer_id', 'order_date', 'item', 'quantity', 'unit_price'] FROM order_csv
),
-- Every well-formed line, with its fields.
lines AS (
    SELECT line, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1),
        lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM (SELECT unnest([record, regexp_replace(header, '^\x{FEFF}', '')]) AS line FROM records UNION SELECT '')
    WHERE regexp_full_match(line, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*))*')
),
split_records AS (
    SELECT records.*, coalesce(h.fields, []) AS names,
           CASE WHEN record = '' THEN 'blank'
                WHEN h.fields IS NULL OR r.fields IS NULL OR len(r.fields) > len(h.fields) THEN 'malformed'
                WHEN len(r.fields) < len(h.fields) THEN 'short'
                ELSE 'ok' END AS status,
           CASE WHEN status IN ('ok', 'short') THEN map_from_entries(list_transform(
               list_distinct(h.fields), lambda name: {'key': name, 'value': r.fields[list_position(h.fields, name)]})) END AS field
    FROM records
    LEFT JOIN lines h ON h.line = regexp_replace(header, '^\x{FEFF}', '')
    LEFT JOIN lines r ON r.line = record
),
loadable_records AS (FROM split_records WHERE status IN ('ok', 'short') AND list_has_all(names, required))
