SELECT * FROM curated_reviews WHERE review_date IS NULL
