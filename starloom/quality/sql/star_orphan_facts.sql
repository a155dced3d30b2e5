SELECT *, if(key_value IS NULL, 'null_key', 'unknown_key') AS problem
FROM (
    SELECT review_id, 'dim_date' AS dimension, date_key AS key_value
    FROM fact_reviews ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT review_id, 'dim_category' AS dimension, category_key AS key_value
    FROM fact_reviews ANTI JOIN dim_category USING (category_key)
    UNION ALL
    SELECT review_id, 'dim_product' AS dimension, product_key AS key_value
    FROM fact_reviews ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT review_id, 'dim_customer' AS dimension, customer_key AS key_value
    FROM fact_reviews ANTI JOIN dim_customer USING (customer_key)
)
