WITH present AS (
    SELECT * FROM (UNPIVOT raw_reviews ON COLUMNS(* EXCLUDE (source_file, landed_at)) INTO NAME column_name VALUE text)
    WHERE text <> ''
)
SELECT column_name,
       (SELECT count(*) FROM raw_reviews) - count(text) AS missing_count,
       count(text) AS present_count,
       count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]{1,18}')) AS integer_count,
       count(*) FILTER (regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_cast(text AS DATE) >= DATE '0001-01-01') AS date_count,
       count(*) FILTER (text IN ('Y', 'N')) AS flag_count,
       max(length(text))::INT AS max_length,
       CASE WHEN present_count = 0 THEN 'string'
            WHEN 100 * integer_count >= 95 * present_count THEN 'bigint'
            WHEN 100 * date_count >= 95 * present_count THEN 'date'
            WHEN 100 * flag_count >= 95 * present_count THEN 'boolean'
            ELSE 'string'
       END AS inferred_type
FROM (SELECT unnest({{source_column_names}}) AS column_name) LEFT JOIN present USING (column_name)
GROUP BY column_name
