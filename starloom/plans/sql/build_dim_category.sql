SELECT row_number() OVER (ORDER BY product_category, marketplace NULLS LAST) AS category_key, *
FROM (SELECT DISTINCT product_category, marketplace FROM curated_reviews WHERE product_category IS NOT NULL)
