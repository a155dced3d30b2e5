SELECT row_number() OVER (ORDER BY product_id) AS product_key, *
FROM (
    SELECT product_id, product_parent, product_title
    FROM curated_reviews
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY review_date DESC NULLS LAST, review_id DESC, etl_processed_at DESC
    ) = 1
)
