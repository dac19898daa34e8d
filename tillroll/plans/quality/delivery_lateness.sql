SELECT delivered_on, n_rows, n_dated, n_late, lags[(n_dated + 1) // 2] AS median_lag,
       lags[(95 * n_dated + 99) // 100] AS p95_lag, lags[n_dated] AS max_lag
FROM (
    SELECT delivered_on, count(*) AS n_rows, count(lag) AS n_dated, count(*) FILTER (lag > 1) AS n_late,
           list(lag ORDER BY lag NULLS LAST) AS lags
    FROM (SELECT delivered_on, (delivered_on - order_date)::INTEGER AS lag FROM checked_orders WHERE origin = 'feed')
    GROUP BY ALL
)
