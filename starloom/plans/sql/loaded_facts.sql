SELECT * REPLACE (star_rating::SMALLINT AS star_rating)
FROM fact_reviews
WHERE length(review_id) <= 20 AND try_cast(star_rating AS SMALLINT) IS NOT NULL
