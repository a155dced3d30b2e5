SELECT reason, source_file,
       marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
       star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date
FROM (SELECT reason, unnest(delivered) FROM {{typed_records}})
WHERE reason IS NOT NULL
