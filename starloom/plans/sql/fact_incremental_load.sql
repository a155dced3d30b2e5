WITH arrivals AS (
    SELECT * FROM {{curated_compaction}} ANTI JOIN fact_reviews USING (review_id)
), customers AS (
    SELECT customer_id, min(customer_key) AS customer_key FROM dim_customer GROUP BY ALL
    UNION ALL
    SELECT *, (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY customer_id)
    FROM (SELECT customer_id FROM arrivals EXCEPT SELECT customer_id FROM dim_customer)
), products AS (
    SELECT product_id, min(product_key) AS product_key FROM dim_product GROUP BY ALL
    UNION ALL
    SELECT *, (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY product_id)
    FROM (SELECT product_id FROM arrivals EXCEPT SELECT product_id FROM dim_product)
), categories AS (
    SELECT product_category, marketplace, min(category_key) AS category_key FROM dim_category GROUP BY ALL
    UNION ALL
    SELECT *, (SELECT coalesce(max(category_key), 0) FROM dim_category)
              + row_number() OVER (ORDER BY product_category, marketplace NULLS LAST)
    FROM (
        SELECT product_category, marketplace FROM arrivals WHERE product_category IS NOT NULL
        EXCEPT
        SELECT product_category, marketplace FROM dim_category
    )
), dates AS (
    SELECT review_date, min(date_key) AS stored_date_key FROM dim_date GROUP BY ALL
)
SELECT review_id, customer_key, product_key,
       coalesce(stored_date_key, strftime(review_date, '%Y%m%d')::BIGINT) AS date_key, category_key,
       star_rating, helpful_votes, total_votes, helpful_ratio,
       verified_purchase AS verified_purchase_flag, vine AS vine_flag
FROM arrivals AS r
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN dates USING (review_date)
LEFT JOIN categories AS c
       ON r.product_category = c.product_category AND r.marketplace IS NOT DISTINCT FROM c.marketplace
