SELECT date_key, category_key, review_date, product_category, marketplace,
       count(*) AS review_count, sum(star_rating)::BIGINT AS star_total
FROM fact_reviews LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_category USING (category_key)
GROUP BY ALL
