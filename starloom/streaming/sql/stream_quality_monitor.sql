SELECT landing_day, count(*) AS row_count, count(reason) AS rejected_count,
       count(*) FILTER (reason IS NULL AND review_date IS NULL) AS null_date_count,
       count(*) FILTER (reason IS NULL AND helpful_votes > total_votes) AS excess_helpful_count,
       count(*) FILTER (reason IS NULL AND landing_day - review_date > 30) AS late_count,
       rejected_count / row_count AS rejected_share
FROM (SELECT *, make_timestamp(epoch_us(delivered.landed_at))::DATE AS landing_day FROM {{typed_records}})
GROUP BY landing_day
