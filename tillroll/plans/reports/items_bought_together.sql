WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n
    FROM (SELECT DISTINCT customer_id, order_date, item FROM customer_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND item IS NOT NULL
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b USING (customer_id, order_date)
WHERE a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 3
