SELECT *, (replace(folder_category, ' ', '_') = replace(product_category, ' ', '_')) IS TRUE AS agrees
FROM (
    SELECT folder_category, nullif(product_category, '') AS product_category,
           count(*) AS row_count, count(DISTINCT source_file) AS file_count
    FROM {{filed_records}}
    GROUP BY 1, 2
)
