WITH commonest AS (
    SELECT product_id, product_title AS common_title, count(*) AS title_rows
    FROM curated_reviews
    WHERE product_title IS NOT NULL
    GROUP BY product_id, product_title
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_title) = 1
)
SELECT product_id, count(*) AS review_count, count(DISTINCT product_title) AS title_count,
       count(DISTINCT product_parent) AS parent_count, count(DISTINCT product_category) AS category_count,
       common_title, coalesce(title_rows, 0) AS common_title_rows
FROM curated_reviews LEFT JOIN commonest USING (product_id)
GROUP BY ALL
HAVING greatest(title_count, parent_count, category_count) > 1
