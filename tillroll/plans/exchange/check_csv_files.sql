SELECT source, file_name, header, n_records, n_malformed, n_short,
       coalesce(array_to_string(list_sort(list_filter(required, lambda name: NOT list_contains(names, name))), ','), '') AS absent_columns,
       coalesce(array_to_string(list_sort(list_filter(list_distinct(names),
           lambda name: NOT list_contains(required, name) AND (source, name) <> ('customers', 'email'))), ','), '') AS extra_columns,
       list_has_all(names, required) AND n_malformed = 0 AS readable
FROM (
    SELECT source, file_name, header, required, names, count(*) FILTER (status <> 'blank') AS n_records,
           count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'short') AS n_short
    FROM split_records GROUP BY ALL
)
