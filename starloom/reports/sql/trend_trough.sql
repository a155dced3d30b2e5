SELECT product_category,
       first(year ORDER BY year) AS first_year, first(avg_rating ORDER BY year) AS first_rating,
       first(year ORDER BY avg_rating, year) AS trough_year, min(avg_rating) AS trough_rating,
       last(year ORDER BY year) AS latest_year, last(avg_rating ORDER BY year) AS latest_rating,
       last(review_count ORDER BY year) AS latest_count,
       trough_rating < first_rating AND trough_rating < latest_rating AS u_shaped
FROM {{rating_trends}}
GROUP BY product_category
