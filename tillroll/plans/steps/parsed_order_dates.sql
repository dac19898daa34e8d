SELECT row_no, order_date, day FROM order_feed LEFT JOIN dates ON text = order_date
