WITH moments AS (
    SELECT product_category, NULL AS star_rating, true AS is_before FROM curated_reviews
    UNION ALL
    SELECT product_category, star_rating, false FROM curated_reviews
    WHERE product_category IN ('Cycling', 'Home Audio') IS NOT TRUE
    UNION ALL
    SELECT product_category, star_rating, false FROM {{curate_reviews}}
    WHERE product_category IN ('Cycling', 'Home Audio')
)
SELECT product_category, product_category IN ('Cycling', 'Home Audio') IS TRUE AS reloaded,
       count(*) FILTER (is_before) AS rows_before, count(star_rating) AS rows_after,
       round(100 * sum(star_rating) / count(star_rating)) / 100 AS avg_star_rating
FROM moments
GROUP BY product_category
