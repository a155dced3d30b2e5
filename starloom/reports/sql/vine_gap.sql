SELECT product_category,
       count(*) FILTER (vine_flag) AS vine_count,
       count(*) FILTER (NOT vine_flag) AS non_vine_count,
       avg(star_rating) FILTER (vine_flag) AS vine_rating,
       avg(star_rating) FILTER (NOT vine_flag) AS non_vine_rating,
       vine_rating - non_vine_rating AS gap
FROM fact_reviews JOIN dim_category USING (category_key)
GROUP BY product_category
