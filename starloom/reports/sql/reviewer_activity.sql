SELECT customer_id, count(*) AS review_count, count(DISTINCT product_key) AS product_count,
       count(*) FILTER (verified_purchase_flag) AS verified_count, count(*) FILTER (vine_flag) AS vine_count,
       round(100 * sum(star_rating) / count(*)) / 100 AS avg_rating,
       sum(helpful_votes)::BIGINT AS helpful_votes, sum(total_votes)::BIGINT AS total_votes,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM fact_reviews JOIN dim_customer USING (customer_key) LEFT JOIN dim_date USING (date_key)
GROUP BY customer_id
