SELECT * EXCLUDE (names, expected),
       coalesce(array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(names, n)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort([n FOR n IN list_distinct(names) IF NOT list_contains(expected, n)]), ','), '')
           AS unknown_columns
FROM (
    SELECT source_file, names, {{source_column_names}} AS expected,
           count(*) FILTER (is_record) AS record_count,
           count(*) FILTER (is_later AND NOT is_record) AS blank_lines,
           count(*) FILTER (is_record AND len(fields) < len(names)) AS short_records,
           count(*) FILTER (is_record AND len(fields) > len(names)) AS long_records,
           count(*) FILTER (is_record AND line_text = header) AS repeated_headers
    FROM {{split_lines}}
    GROUP BY source_file, names
)
