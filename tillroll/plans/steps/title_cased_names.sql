SELECT row_no, raw.customer_name, cleaned.customer_name AS title_cased
FROM customer_feed raw JOIN checked_customers cleaned USING (row_no) WHERE origin = 'feed'
