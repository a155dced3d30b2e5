SELECT product_category, star_rating, count(*) AS review_count, avg((total_votes > 0)::INT) AS voted_share,
       sum(helpful_votes) FILTER (total_votes > 0) / sum(total_votes) FILTER (total_votes > 0) AS helpful_share
FROM fact_reviews JOIN dim_category USING (category_key)
GROUP BY ALL
