SELECT *, false AS is_new FROM dim_customer
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY customer_id),
       customer_id, true
FROM (SELECT customer_id FROM curated_reviews EXCEPT SELECT customer_id FROM dim_customer)
