SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id
FROM (SELECT DISTINCT customer_id FROM curated_reviews)
