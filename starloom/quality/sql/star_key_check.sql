WITH per_key AS (
    SELECT 'dim_date' AS table_name, count(*) AS uses, count(DISTINCT t) AS versions FROM dim_date AS t GROUP BY date_key
    UNION ALL
    SELECT 'dim_category' AS table_name, count(*) AS uses, count(DISTINCT t) AS versions FROM dim_category AS t GROUP BY category_key
    UNION ALL
    SELECT 'dim_product' AS table_name, count(*) AS uses, count(DISTINCT t) AS versions FROM dim_product AS t GROUP BY product_key
    UNION ALL
    SELECT 'dim_customer' AS table_name, count(*) AS uses, count(DISTINCT t) AS versions FROM dim_customer AS t GROUP BY customer_key
    UNION ALL
    SELECT 'fact_reviews' AS table_name, count(*) AS uses, count(DISTINCT t) AS versions FROM fact_reviews AS t GROUP BY review_id
)
SELECT table_name, key_column, coalesce(sum(uses), 0)::BIGINT AS row_count, count(uses) AS distinct_keys,
       count(*) FILTER (uses > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys,
       repeated_keys = 0 AS passed
FROM (
    VALUES ('dim_date', 'date_key'), ('dim_category', 'category_key'), ('dim_product', 'product_key'),
           ('dim_customer', 'customer_key'), ('fact_reviews', 'review_id')
) AS declared (table_name, key_column)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name, key_column
