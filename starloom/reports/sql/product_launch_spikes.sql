WITH days AS (
    SELECT product_id, review_date, count(*) AS reviews FROM curated_reviews WHERE review_date IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT opening.product_id, opening.review_date, opening.reviews, sum(inside.reviews)::BIGINT AS in_span
    FROM days AS opening JOIN days AS inside
      ON opening.product_id = inside.product_id AND inside.review_date - opening.review_date BETWEEN 0 AND 89
    GROUP BY ALL
)
SELECT product_id, sum(reviews)::BIGINT AS review_count, min(review_date) AS first_date,
       first(in_span ORDER BY review_date) AS launch_count, launch_count / review_count AS launch_share,
       first(review_date ORDER BY in_span DESC, review_date) AS peak_start, max(in_span) AS peak_count
FROM spans
GROUP BY product_id
