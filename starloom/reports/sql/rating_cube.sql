SELECT grouping(product_category, year, verified_purchase_flag, vine_flag)::INT AS rolled_up,
       product_category, year, verified_purchase_flag, vine_flag,
       count(*) AS review_count, count(*) FILTER (total_votes > 0) AS voted_count,
       count(DISTINCT customer_key) AS reviewer_count, round(100 * sum(star_rating) / count(*)) / 100 AS avg_rating
FROM fact_reviews LEFT JOIN dim_category USING (category_key) LEFT JOIN dim_date USING (date_key)
GROUP BY CUBE (product_category, year, verified_purchase_flag, vine_flag)
HAVING count(*) > 0
