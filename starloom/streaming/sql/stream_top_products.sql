SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY review_count DESC, product_id))::INT AS product_rank,
       product_id, review_count
FROM (
    SELECT DATE '1970-01-01' + 7 * (floor(epoch_us(delivered.landed_at) / 604800e6) - weeks_back)::INT AS window_start,
           product_id, count(DISTINCT review_id) AS review_count
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM {{typed_records}} WHERE reason IS NULL)
    GROUP BY ALL
)
QUALIFY product_rank <= 10
