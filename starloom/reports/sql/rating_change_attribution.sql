WITH yearly AS (
    SELECT product_category, year, avg(star_rating) AS rating, avg(verified_purchase_flag::INT) AS share,
           avg(star_rating) FILTER (verified_purchase_flag) AS verified,
           avg(star_rating) FILTER (NOT verified_purchase_flag) AS unverified
    FROM fact_reviews JOIN dim_category USING (category_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT b.product_category, b.year, b.share AS verified_share, b.rating - a.rating AS rating_change,
       (b.share - a.share) * (a.verified + b.verified - a.unverified - b.unverified) / 2 AS mix_effect,
       (a.share + b.share) / 2 * (b.verified - a.verified)
           + (1 - (a.share + b.share) / 2) * (b.unverified - a.unverified) AS rating_effect
FROM yearly AS a JOIN yearly AS b ON b.product_category = a.product_category AND b.year = a.year::INT + 1
