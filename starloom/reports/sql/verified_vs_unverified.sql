SELECT product_category, verified_purchase_flag,
       round(100 * sum(star_rating) / count(*)) / 100 AS avg_rating, count(*) AS review_count
FROM fact_reviews JOIN dim_category USING (category_key)
GROUP BY ALL
ORDER BY product_category, verified_purchase_flag
