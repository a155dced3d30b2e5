SELECT product_key, product_id, count(*) AS review_count, round(100 * sum(star_rating) / count(*)) / 100 AS avg_rating,
       sum(helpful_votes)::BIGINT AS helpful_votes, sum(total_votes)::BIGINT AS total_votes
FROM fact_reviews LEFT JOIN dim_product USING (product_key)
GROUP BY ALL
