-- The ten most reviewed products with their mean rating.
SELECT product_category, product_id, min_by(product_title, product_key) AS product_title,
       sum(reviews) AS review_count, round(100 * sum(stars) / sum(reviews)) / 100 AS avg_rating
FROM (SELECT category_key, product_key, sum(star_rating) AS stars, count(*) AS reviews FROM fact_reviews GROUP BY ALL)
JOIN dim_category USING (category_key)
JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY review_count DESC, product_category, product_id
LIMIT 10
