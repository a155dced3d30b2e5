SELECT table_name, staged_rows, staged_rows - rejected_rows AS loaded_rows, rejected_rows
FROM (
    SELECT 'dim_date' AS table_name, count(*) AS staged_rows, 0::BIGINT AS rejected_rows FROM dim_date
    UNION ALL
    SELECT 'dim_category', count(*), count(*) FILTER (length(product_category) > 50 OR length(marketplace) > 5)
    FROM dim_category
    UNION ALL
    SELECT 'dim_product', count(*),
           count(*) FILTER (length(product_id) > 50 OR length(product_parent) > 50 OR length(product_title) > 1000)
    FROM dim_product
    UNION ALL
    SELECT 'dim_customer', count(*), count(*) FILTER (length(customer_id) > 20) FROM dim_customer
    UNION ALL
    SELECT 'fact_reviews', count(*), count(*) FILTER (length(review_id) > 20 OR try_cast(star_rating AS SMALLINT) IS NULL)
    FROM fact_reviews
)
