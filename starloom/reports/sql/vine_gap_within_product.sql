WITH sides AS (
    SELECT product_category, product_key, vine_flag, count(*) AS reviews, sum(star_rating) / count(*) AS rating
    FROM fact_reviews JOIN dim_category USING (category_key)
    GROUP BY ALL
)
SELECT product_category, count(*) AS product_count,
       sum(inside.reviews)::BIGINT AS vine_count, sum(outside.reviews)::BIGINT AS non_vine_count,
       count(*) FILTER (inside.rating > outside.rating) AS higher_products,
       avg(inside.rating - outside.rating) AS mean_gap
FROM sides AS inside JOIN sides AS outside USING (product_category, product_key)
WHERE inside.vine_flag AND NOT outside.vine_flag
GROUP BY product_category
