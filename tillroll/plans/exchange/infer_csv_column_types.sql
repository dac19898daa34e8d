WITH fields AS (
    SELECT source, file_name, column_name, CASE WHEN value NOT IN (FROM markers) THEN value END AS value
    FROM (SELECT source, file_name, unnest(map_keys(field)) AS column_name, unnest(map_values(field)) AS value FROM split_records)
)
SELECT source, file_name, column_name, count(*) AS n_values, count(*) - count(value) AS n_missing,
       CASE WHEN bool_and(try_cast(trim(value) AS BIGINT) IS NOT NULL AND regexp_full_match(value, ' *[+-]?\d+ *')) THEN 'bigint'
            WHEN bool_and(value IS NULL OR regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM fields GROUP BY ALL
