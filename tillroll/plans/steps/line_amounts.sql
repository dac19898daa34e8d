SELECT row_no, raw.quantity, raw.unit_price, order_amount FROM order_feed raw JOIN good_orders USING (row_no)
