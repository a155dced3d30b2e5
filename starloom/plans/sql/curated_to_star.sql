SELECT review_id, customer_key, product_key, strftime(review_date, '%Y%m%d')::BIGINT AS date_key, category_key,
       star_rating, helpful_votes, total_votes, helpful_ratio,
       verified_purchase AS verified_purchase_flag, vine AS vine_flag
FROM curated_reviews AS r
LEFT JOIN {{build_dim_customer}} USING (customer_id)
LEFT JOIN {{build_dim_product}} USING (product_id)
LEFT JOIN {{build_dim_category}} AS c
       ON r.product_category = c.product_category AND r.marketplace IS NOT DISTINCT FROM c.marketplace
