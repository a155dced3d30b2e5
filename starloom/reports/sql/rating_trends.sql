SELECT product_category, year, round(100 * sum(star_rating) / count(*)) / 100 AS avg_rating, count(*) AS review_count
FROM fact_reviews JOIN dim_category USING (category_key) JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY product_category, year
