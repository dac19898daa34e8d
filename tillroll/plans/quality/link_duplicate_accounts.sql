WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, CASE WHEN contains(email, '@')
        THEN translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS address
    FROM (SELECT customer_id, email FROM customer_feed UNION ALL SELECT customer_id, email FROM customer_snapshots)
    WHERE customer_id IS NOT NULL
),
links AS (SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM holders a JOIN holders b USING (address)),
reached AS (
    SELECT customer_id, customer_id AS start FROM holders
    UNION
    SELECT there, start FROM reached JOIN links ON here = customer_id WHERE start < there
),
members AS (SELECT customer_id, min(start) AS group_id FROM reached GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER linked AS n_accounts, coalesce(sum(spend) OVER linked, 0)::DECIMAL(22, 2) AS group_spend
FROM members LEFT JOIN (SELECT customer_id, sum(order_amount) AS spend FROM customer_orders GROUP BY ALL) USING (customer_id)
WINDOW linked AS (PARTITION BY group_id)
