SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY review_count DESC, product_id))::INT AS product_rank,
       product_id, product_title, review_count, avg_rating,
       review_count / sum(review_count) OVER (PARTITION BY product_category) AS category_share
FROM {{category_products}}
QUALIFY product_rank <= 10
