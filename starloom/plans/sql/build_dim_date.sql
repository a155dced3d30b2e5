SELECT DISTINCT strftime(review_date, '%Y%m%d')::BIGINT AS date_key, review_date,
       year(review_date)::SMALLINT AS year, month(review_date)::SMALLINT AS month, day(review_date)::SMALLINT AS day,
       (dayofweek(review_date) + 1)::SMALLINT AS day_of_week, quarter(review_date)::SMALLINT AS quarter
FROM curated_reviews
WHERE review_date IS NOT NULL
