SELECT product_category,
       count(*) FILTER (verified_purchase_flag) AS verified_count,
       count(*) FILTER (NOT verified_purchase_flag) AS unverified_count,
       avg(star_rating) FILTER (verified_purchase_flag) AS verified_rating,
       avg(star_rating) FILTER (NOT verified_purchase_flag) AS unverified_rating,
       verified_rating - unverified_rating AS gap
FROM fact_reviews JOIN dim_category USING (category_key)
GROUP BY product_category
