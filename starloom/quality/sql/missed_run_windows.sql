SELECT previous_run_at, next_run_at, (epoch_us(next_run_at) - epoch_us(previous_run_at)) / 3600e6 AS gap_hours,
       catch_up_rows
FROM (
    SELECT lag(etl_processed_at) OVER (ORDER BY etl_processed_at) AS previous_run_at,
           etl_processed_at AS next_run_at, count(*) AS catch_up_rows
    FROM curated_reviews
    GROUP BY etl_processed_at
)
WHERE gap_hours > 36
