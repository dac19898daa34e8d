SELECT * FROM order_feed
QUALIFY coalesce(delivered_on - lag(delivered_on) OVER (
    PARTITION BY order_id, customer_id, order_date, item, quantity, unit_price ORDER BY delivered_on, row_no) > 7, true)
