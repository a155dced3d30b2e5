SELECT product_category, round(CAST(10000 * sum(ratio) AS DOUBLE) / count(ratio)) / 10000 AS avg_helpful_ratio,
       count(*) AS review_count
FROM (
    SELECT category_key, CAST(CAST(helpful_ratio AS STRING) AS DECIMAL(24, 4)) AS ratio
    FROM fact_reviews
    WHERE total_votes > 0
) AS voted
JOIN dim_category USING (category_key)
GROUP BY ALL
ORDER BY avg_helpful_ratio DESC NULLS FIRST, product_category
