SELECT verified_purchase, count(*) AS row_count FROM curated_reviews GROUP BY ALL
