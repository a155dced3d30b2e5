SELECT count(*) AS raw_rows,
       count(*) FILTER (reason IS NULL OR reason NOT LIKE 'missing%') AS after_null_drops,
       count(*) FILTER (reason IS NULL) AS after_quality_filters,
       count(DISTINCT review_id) FILTER (reason IS NULL) AS after_deduplication,
       (SELECT count(*) FROM {{curate_reviews}}) AS final_rows
FROM {{typed_records}}
