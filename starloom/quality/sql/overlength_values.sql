SELECT column_name, text_value, length(text_value)::INT AS value_length, max_width, count(*) AS row_count
FROM (
    UNPIVOT curated_reviews
    ON review_id, customer_id, product_id, product_parent, product_title, product_category, marketplace
    INTO NAME column_name VALUE text_value
)
JOIN (
    VALUES ('review_id', 20), ('customer_id', 20), ('product_id', 50), ('product_parent', 50),
           ('product_title', 1000), ('product_category', 50), ('marketplace', 5)
) AS widths (column_name, max_width) USING (column_name)
WHERE length(text_value) > max_width
GROUP BY ALL
