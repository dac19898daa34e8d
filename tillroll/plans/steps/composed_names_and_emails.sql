SELECT row_no, words[1] || ' ' || words[-1] AS customer_name,
       lower(words[1]) || '.' || lower(words[-1]) || ((customer_id % 1000 + 1000) % 1000) || '@example.com' AS email
FROM (SELECT *, CASE WHEN customer_name NOT IN (FROM markers) THEN string_split(trim(customer_name, ' '), ' ') END AS words FROM customer_feed)
