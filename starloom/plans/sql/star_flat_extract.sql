SELECT review_id, customer_id, product_id, product_parent, product_title, product_category, marketplace,
       review_date, year, quarter, month, day_of_week,
       star_rating, helpful_votes, total_votes, helpful_ratio, verified_purchase_flag, vine_flag
FROM fact_reviews
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_category USING (category_key)
LEFT JOIN dim_date USING (date_key)
