WITH days AS (
    SELECT day, count(row_no) AS n_rows, count(*) FILTER (NOT good) AS n_bad
    FROM (SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY))::DATE AS day FROM order_feed)
    LEFT JOIN (FROM checked_orders WHERE origin = 'feed') ON delivered_on = day
    GROUP BY day
)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing'
               WHEN n_bad * 100 > n_rows * 2 THEN 'many_bad_rows'
               WHEN n_rows * 2 < usual_rows THEN 'few_rows'
               WHEN n_rows > usual_rows * 2 THEN 'many_rows' END AS alert
FROM (
    SELECT day AS delivered_on, n_rows, n_bad,
           (SELECT median(n_rows) FROM days earlier WHERE n_rows > 0 AND days.day - earlier.day BETWEEN 1 AND 14) AS usual_rows
    FROM days
)
