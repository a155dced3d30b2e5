-- How helpful the reviews that got votes are, per category. Each ratio is rounded before the mean is.
SELECT product_category, round(double(sum(steps)) / sum(ratios)) / 10000 AS avg_helpful_ratio,
       sum(reviews) AS review_count
FROM (
    SELECT category_key, sum(CAST(ratio * 10000 AS DECIMAL(28, 0))) AS steps, count(ratio) AS ratios,
           count(*) AS reviews
    FROM (SELECT *, try_cast(helpful_ratio AS DECIMAL(24, 4)) AS ratio FROM fact_reviews)
    WHERE total_votes > 0
    GROUP BY ALL
)
JOIN dim_category USING (category_key)
GROUP BY ALL
ORDER BY avg_helpful_ratio DESC NULLS FIRST, product_category
