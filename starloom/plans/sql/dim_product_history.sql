WITH days AS (
    SELECT product_id, review_date, product_parent, product_title,
           count(*) OVER (PARTITION BY product_id, review_date) AS reviews
    FROM curated_reviews
    WHERE review_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, review_date ORDER BY review_id DESC, etl_processed_at DESC) = 1
), changes AS (
    SELECT *,
           [product_parent, product_title] IS DISTINCT FROM lag([product_parent, product_title]) OVER by_day AS is_change
    FROM days
    WINDOW by_day AS (PARTITION BY product_id ORDER BY review_date)
), versions AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY product_id ORDER BY review_date)::INT AS version_no FROM changes
)
SELECT product_id, version_no, product_parent, product_title, min(review_date) AS valid_from,
       lead(min(review_date)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
       sum(reviews)::BIGINT AS review_count
FROM versions
GROUP BY product_id, version_no, product_parent, product_title
