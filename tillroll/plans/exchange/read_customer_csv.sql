SELECT row_no, file_name, status,
       CASE WHEN field['customer_id'] NOT IN (FROM markers) THEN field['customer_id'] END AS customer_id,
       CASE WHEN field['customer_name'] NOT IN (FROM markers) THEN field['customer_name'] END AS customer_name,
       CASE WHEN field['email'] NOT IN (FROM markers) THEN field['email'] END AS email,
       CASE WHEN field['signup_date'] NOT IN (FROM markers) THEN field['signup_date'] END AS signup_date
FROM split_records WHERE source = 'customers' AND status <> 'blank'
