WITH products AS (
    SELECT product_category, product_key, count(*) AS reviews
    FROM fact_reviews JOIN dim_category USING (category_key)
    WHERE product_key IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER quietest_first AS place, sum(reviews) OVER quietest_first AS up_to_here,
           sum(reviews) OVER (PARTITION BY product_category) AS total
    FROM products
    WINDOW quietest_first AS (PARTITION BY product_category ORDER BY reviews, product_key)
)
SELECT product_category, count(*) AS product_count, sum(reviews)::BIGINT AS review_count,
       max(reviews) / sum(reviews) AS top_product_share,
       count(*) FILTER (2 * up_to_here > total) AS half_volume_products,
       (2 * sum(place * reviews) / sum(reviews) - count(*) - 1) / count(*) AS gini
FROM ranked
GROUP BY product_category
