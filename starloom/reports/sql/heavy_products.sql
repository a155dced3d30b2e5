SELECT product_id, count(*) AS approx_count, (SELECT count(*) FROM curated_reviews) AS total_rows
FROM curated_reviews
GROUP BY product_id
HAVING 200 * count(*) >= (SELECT count(*) FROM curated_reviews)
