SELECT * EXCLUDE (product_category),
       customer_key IS NULL OR product_key IS NULL OR (category_key IS NULL AND product_category IS NOT NULL) AS pending
FROM (
    SELECT review_id, etl_processed_at, product_category,
           (SELECT min(customer_key) FROM dim_customer AS d WHERE d.customer_id = r.customer_id) AS customer_key,
           (SELECT min(product_key) FROM dim_product AS d WHERE d.product_id = r.product_id) AS product_key,
           strftime(review_date, '%Y%m%d')::BIGINT AS date_key,
           (SELECT min(category_key) FROM dim_category AS d
            WHERE d.product_category = r.product_category
              AND d.marketplace IS NOT DISTINCT FROM r.marketplace) AS category_key
    FROM curated_reviews AS r
)
