SELECT review_id, coalesce(any_value(removed_rows) + 1, 0) AS curated_rows, count(f.star_rating) AS fact_rows,
       CASE WHEN fact_rows = 0 THEN 'curated_only'
            WHEN curated_rows = 0 THEN 'star_only'
            WHEN bool_and(c.star_rating = f.star_rating AND c.helpful_votes = f.helpful_votes
                          AND c.total_votes = f.total_votes AND verified_purchase = verified_purchase_flag
                          AND vine = vine_flag) THEN 'equal'
            ELSE 'different'
       END AS status
FROM {{curated_compaction}} AS c FULL JOIN fact_reviews AS f USING (review_id)
GROUP BY review_id
