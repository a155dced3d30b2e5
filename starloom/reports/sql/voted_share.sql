SELECT *, voted_count / nullif(review_count, 0) AS voted_share
FROM (
    SELECT 'all' AS scope, NULL::VARCHAR AS product_category,
           count(*) AS review_count, count(*) FILTER (total_votes > 0) AS voted_count
    FROM fact_reviews
    UNION ALL
    SELECT 'category', product_category, count(*), count(*) FILTER (total_votes > 0)
    FROM fact_reviews JOIN dim_category USING (category_key)
    GROUP BY product_category
)
