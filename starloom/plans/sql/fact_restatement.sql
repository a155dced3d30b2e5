SELECT review_id, c.star_rating, c.helpful_votes, c.total_votes, c.helpful_ratio,
       c.verified_purchase AS verified_purchase_flag, c.vine AS vine_flag, count(*) AS restated_rows
FROM {{curated_compaction}} AS c JOIN fact_reviews AS f USING (review_id)
WHERE c.star_rating <> f.star_rating OR c.helpful_votes <> f.helpful_votes OR c.total_votes <> f.total_votes
   OR c.helpful_ratio IS DISTINCT FROM f.helpful_ratio
   OR c.verified_purchase <> f.verified_purchase_flag OR c.vine <> f.vine_flag
GROUP BY ALL
