SELECT review_id, etl_processed_at, product_title, review_body, review_date, star_rating, helpful_ratio,
       (SELECT count(*) FROM fact_reviews AS f WHERE f.review_id = r.review_id) AS fact_rows
FROM curated_reviews AS r
WHERE star_rating < 1 OR star_rating > 5 OR helpful_ratio < 0 OR helpful_ratio > 1
   OR review_body IS NULL OR review_date IS NULL
