SELECT count(*) AS row_count,
       min(star_rating) AS min_star_rating, max(star_rating) AS max_star_rating,
       min(review_date) AS min_review_date, max(review_date) AS max_review_date,
       min(helpful_ratio) AS min_helpful_ratio, max(helpful_ratio) AS max_helpful_ratio,
       count(*) FILTER (star_rating < 1 OR star_rating > 5) AS stars_out_of_range,
       count(*) FILTER (helpful_ratio < 0 OR helpful_ratio > 1) AS ratios_out_of_range,
       count(*) - count(review_body) AS null_review_bodies,
       count(*) - count(review_date) AS null_review_dates,
       count(*) FILTER (verified_purchase) AS verified_rows,
       count(*) FILTER (NOT verified_purchase) AS unverified_rows,
       stars_out_of_range = 0 AND ratios_out_of_range = 0 AND null_review_bodies = 0 AS passed
FROM curated_reviews
