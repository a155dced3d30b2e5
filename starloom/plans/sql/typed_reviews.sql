SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
       star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date,
       delivered.source_file, delivered.landed_at, reason IS NULL AS is_valid
FROM {{typed_records}}
