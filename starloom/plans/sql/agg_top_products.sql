SELECT product_category, product_id, product_title,
       count(*) AS review_count, round(100 * sum(star_rating) / count(*)) / 100 AS avg_star_rating
FROM curated_reviews
GROUP BY ALL
