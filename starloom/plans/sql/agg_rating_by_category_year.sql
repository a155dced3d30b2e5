SELECT product_category, year(review_date)::INT AS year,
       round(100 * sum(star_rating) / count(*)) / 100 AS avg_star_rating, count(*) AS review_count
FROM curated_reviews
GROUP BY ALL
