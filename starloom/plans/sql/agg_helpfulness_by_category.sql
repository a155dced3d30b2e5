SELECT product_category, round(avg(helpful_ratio)::DECIMAL(38, 12), 2)::DOUBLE AS avg_helpful_ratio,
       count(*) AS review_count
FROM curated_reviews
GROUP BY ALL
