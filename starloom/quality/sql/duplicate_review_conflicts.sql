WITH versions AS (
    SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM raw_reviews
), differences AS (
    SELECT review_id, column_name
    FROM versions UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (review_id))))
    GROUP BY ALL
    HAVING count(DISTINCT [text]) > 1
)
SELECT review_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       (SELECT count(*) FROM versions AS v WHERE v.review_id = r.review_id) AS version_count,
       (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '')
        FROM differences AS d WHERE d.review_id = r.review_id) AS differing_columns
FROM raw_reviews AS r
WHERE review_id <> ''
GROUP BY review_id
HAVING count(*) > 1
