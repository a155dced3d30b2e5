-- Raw records with the category that their folder names.
SELECT *,
       CASE WHEN contains(source_file, 'product_category=')
            THEN split_part(source_file[instr(source_file, 'product_category=') + 17:], '/', 1)
       END AS folder_category
FROM raw_reviews
