WITH yearly AS {{rating_trends}}
SELECT this.product_category, this.year, this.review_count,
       coalesce(earlier.review_count, 0) AS previous_count,
       this.review_count / earlier.review_count - 1 AS growth,
       (sum(this.review_count) OVER (PARTITION BY this.product_category ORDER BY this.year))::BIGINT AS running_count,
       this.review_count / sum(this.review_count) OVER (PARTITION BY this.year) AS share_of_year
FROM yearly AS this
LEFT JOIN yearly AS earlier ON this.product_category = earlier.product_category AND this.year = earlier.year + 1
