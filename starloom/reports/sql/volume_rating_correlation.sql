WITH points AS (
    SELECT product_category, count(*) AS volume, sum(star_rating) / count(*) AS rating
    FROM fact_reviews JOIN dim_category USING (category_key)
    WHERE product_key IS NOT NULL
    GROUP BY product_category, product_key
), ranked AS (
    SELECT *, (rank() OVER by_volume + count(*) OVER by_volume) / 2 AS volume_rank,
           (rank() OVER by_rating + count(*) OVER by_rating) / 2 AS rating_rank
    FROM points
    WINDOW by_volume AS (PARTITION BY product_category ORDER BY volume),
           by_rating AS (PARTITION BY product_category ORDER BY rating)
)
SELECT product_category, count(*) AS product_count,
       if(count(DISTINCT volume) > 1 AND count(DISTINCT rating) > 1, corr(volume, rating), NULL) AS linear_correlation,
       if(linear_correlation IS NULL, NULL, corr(volume_rank, rating_rank)) AS rank_correlation
FROM ranked
GROUP BY product_category
