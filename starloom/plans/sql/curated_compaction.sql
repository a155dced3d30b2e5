SELECT *, count(*) OVER (PARTITION BY review_id) - 1 AS removed_rows
FROM curated_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY etl_processed_at DESC) = 1
