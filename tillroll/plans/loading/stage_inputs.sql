WITH latest AS (SELECT coalesce(max(delivered_on), DATE '2025-03-31') AS day FROM customer_snapshots),
staged AS (
    SELECT 'customers' AS source, delivered_on, [customer_id] AS ids, [customer_name, email, signup_date] AS texts
    FROM customer_snapshots WHERE delivered_on < (FROM latest)
    UNION ALL
    SELECT 'customers', (FROM latest), [customer_id], [customer_name, email, signup_date] FROM customer_feed
    UNION ALL
    SELECT 'orders', delivered_on, [order_id, customer_id], [order_date, item, quantity, unit_price] FROM order_feed
),
cleared AS (
    SELECT staged.*, list_filter(texts, lambda text: NOT list_contains(missing, text)) AS present
    FROM staged, (SELECT list(marker) AS missing FROM markers)
)
SELECT source, strftime(delivered_on, '%Y%m%dT000000') AS run_tag, count(*) AS n_rows,
       sum(len(ids) - list_count(ids) + len(texts) - len(present))::BIGINT AS null_fields,
       sum(coalesce(list_sum(list_transform(present, lambda text: length(text))), 0))::BIGINT AS text_chars
FROM cleared GROUP BY ALL
