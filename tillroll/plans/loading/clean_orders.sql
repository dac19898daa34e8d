SELECT * EXCLUDE (delivered_on) FROM good_orders
