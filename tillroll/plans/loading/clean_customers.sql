SELECT * FROM good_customers
