-- Mean rating and volume of verified and unverified purchases per category.
SELECT product_category, verified_purchase_flag,
       round(100 * sum(stars) / sum(reviews)) / 100 AS avg_rating, sum(reviews) AS review_count
FROM (
    SELECT category_key, verified_purchase_flag, sum(star_rating) AS stars, count(*) AS reviews
    FROM fact_reviews
    GROUP BY ALL
)
JOIN dim_category USING (category_key)
GROUP BY ALL
ORDER BY product_category, verified_purchase_flag
