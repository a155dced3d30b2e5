-- Curated rows with a value out of range or missing, and how many facts each has.
WITH suspects AS (
    SELECT review_id, etl_processed_at, product_title, review_body, review_date, star_rating, helpful_ratio
    FROM curated
    WHERE star_rating NOT BETWEEN 1 AND 5 OR helpful_ratio NOT BETWEEN 0 AND 1
       OR review_body IS NULL OR review_date IS NULL
)
SELECT suspects.*, coalesce(facts, 0) AS fact_rows
FROM suspects
LEFT JOIN (SELECT review_id AS loaded_id, count(*) AS facts FROM fact_reviews GROUP BY ALL) ON review_id = loaded_id
