-- Mean rating and volume per category and year.
SELECT product_category, year, round(100 * sum(stars) / sum(reviews)) / 100 AS avg_rating, sum(reviews) AS review_count
FROM (SELECT category_key, date_key, sum(star_rating) AS stars, count(*) AS reviews FROM fact_reviews GROUP BY ALL)
JOIN dim_category USING (category_key)
JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY product_category, year
