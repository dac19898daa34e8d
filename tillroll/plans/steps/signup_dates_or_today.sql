SELECT row_no, coalesce(day, DATE '2025-03-31') AS signup_date FROM customer_feed LEFT JOIN (FROM dates WHERE year_first) ON text = signup_date
