-- Mean rating and volume inside and outside the free-product program per category.
SELECT product_category, vine_flag,
       round(100 * sum(stars) / sum(reviews)) / 100 AS avg_rating, sum(reviews) AS review_count
FROM (
    SELECT category_key, vine_flag, sum(star_rating) AS stars, count(*) AS reviews
    FROM fact_reviews
    GROUP BY ALL
)
JOIN dim_category USING (category_key)
GROUP BY ALL
ORDER BY product_category, vine_flag
