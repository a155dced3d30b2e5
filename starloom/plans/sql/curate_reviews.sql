-- The best valid version of each review, without the time of the run.
SELECT review_id, customer_id, product_id, product_parent, product_category, product_title,
       review_headline, review_body, review_date, star_rating, helpful_votes, total_votes,
       helpful_votes / nullif(total_votes, 0) AS helpful_ratio, verified_purchase, vine, marketplace
FROM {{typed_records}}
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_date DESC NULLS LAST, total_votes DESC, helpful_votes DESC, customer_id, product_id,
             product_parent NULLS LAST, product_category NULLS LAST, product_title NULLS LAST,
             review_headline, review_body, star_rating, verified_purchase, vine, marketplace NULLS LAST
) = 1
