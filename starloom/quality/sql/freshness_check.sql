SELECT *,
       (epoch_us(TIMESTAMPTZ '2025-01-01 12:00:00+00') - epoch_us(last_processed_at)) / 3600e6 AS age_hours,
       coalesce(age_hours > 36, true) AS stale
FROM (
    SELECT 'all' AS scope, NULL::VARCHAR AS product_category, max(etl_processed_at) AS last_processed_at,
           count(*) FILTER (etl_processed_at = last_run) AS last_run_rows, max(review_date) AS latest_review_date
    FROM (SELECT *, max(etl_processed_at) OVER () AS last_run FROM curated_reviews)
    UNION ALL
    SELECT 'category', product_category, max(etl_processed_at),
           count(*) FILTER (etl_processed_at = last_run), max(review_date)
    FROM (SELECT *, max(etl_processed_at) OVER (PARTITION BY product_category) AS last_run FROM curated_reviews)
    GROUP BY product_category
)
