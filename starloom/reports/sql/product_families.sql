-- A family's least product has no lesser neighbour, and reaches all the others through greater ones.
WITH RECURSIVE links AS (
    SELECT product_id AS one, min(product_id) OVER (PARTITION BY product_parent) AS other
    FROM curated_reviews
    WHERE product_parent <> ''
), neighbours AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reached (start_id, product_id) AS (
    SELECT product_id, product_id FROM curated_reviews WHERE product_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT start_id, other FROM reached JOIN neighbours ON one = product_id WHERE other > start_id
), members AS (
    SELECT product_id, min(start_id) AS family_id FROM reached GROUP BY product_id
), families AS (
    SELECT family_id, count(DISTINCT product_id) AS family_products, count(*) AS family_reviews,
           round(100 * sum(star_rating) / count(*)) / 100 AS family_rating
    FROM curated_reviews JOIN members USING (product_id)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
