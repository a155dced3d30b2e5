SELECT product_category, product_id, product_title,
       count(*) AS review_count, round(100 * sum(star_rating) / count(*)) / 100 AS avg_star_rating,
       count(*) FILTER (etl_processed_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00') AS added_count
FROM curated_reviews
GROUP BY ALL
