-- Every raw record typed and defaulted, beside the record as delivered and the first rule it breaks.
WITH date_parts AS (
    SELECT raw_reviews AS delivered,
           regexp_extract(trim(review_date, ' '), '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$',
                          ['y', 'm', 'd']) AS part
    FROM raw_reviews
), readings AS (
    SELECT delivered,
           try_cast(regexp_extract(delivered.star_rating, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS read_stars,
           try_cast(regexp_extract(delivered.helpful_votes, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS read_helpful,
           try_cast(regexp_extract(delivered.total_votes, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS read_total,
           try_cast(nullif(nullif(part.y, ''), '0000') || '-' || coalesce(nullif(part.m, ''), '1')
                    || '-' || coalesce(nullif(part.d, ''), '1') AS DATE) AS review_date
    FROM date_parts
), typed AS (
    SELECT *,
           nullif(delivered.review_id, '') AS review_id,
           nullif(delivered.customer_id, '') AS customer_id,
           nullif(delivered.product_id, '') AS product_id,
           nullif(delivered.product_parent, '') AS product_parent,
           nullif(delivered.product_category, '') AS product_category,
           nullif(delivered.product_title, '') AS product_title,
           coalesce(nullif(delivered.review_headline, ''), '[No Title]') AS review_headline,
           nullif(delivered.review_body, '') AS review_body,
           read_stars AS star_rating,
           coalesce(read_helpful, 0) AS helpful_votes,
           coalesce(read_total, 0) AS total_votes,
           coalesce(delivered.verified_purchase = 'Y', false) AS verified_purchase,
           coalesce(delivered.vine = 'Y', false) AS vine,
           nullif(delivered.marketplace, '') AS marketplace
    FROM readings
)
SELECT *,
       CASE WHEN review_id IS NULL THEN 'missing_review_id'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN product_id IS NULL THEN 'missing_product_id'
            WHEN star_rating IS NULL THEN 'missing_star_rating'
            WHEN review_body IS NULL THEN 'missing_review_body'
            WHEN star_rating NOT BETWEEN 1 AND 5 THEN 'star_rating_out_of_range'
            WHEN helpful_votes < 0 THEN 'negative_helpful_votes'
            WHEN total_votes < 0 THEN 'negative_total_votes'
       END AS reason
FROM typed
