-- Volume and mean rating of every known product within each known category.
SELECT product_category, product_id, min(product_title) AS product_title,
       count(*) AS review_count, round(100 * sum(star_rating) / count(*)) / 100 AS avg_rating
FROM fact_reviews JOIN dim_category USING (category_key) JOIN dim_product USING (product_key)
GROUP BY ALL
