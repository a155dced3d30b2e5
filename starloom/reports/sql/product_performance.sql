SELECT * FROM {{category_products}} ORDER BY review_count DESC, product_category, product_id LIMIT 10
