WITH valid AS (SELECT * FROM {{typed_records}} WHERE reason IS NULL)
SELECT column_name, nullif(text, '') AS raw_value, replacement, count(*) AS row_count
FROM (
    SELECT 'helpful_votes' AS column_name, delivered.helpful_votes AS text, '0' AS replacement
    FROM valid WHERE read_helpful IS NULL
    UNION ALL
    SELECT 'total_votes', delivered.total_votes, '0' FROM valid WHERE read_total IS NULL
    UNION ALL
    SELECT 'verified_purchase', delivered.verified_purchase, 'false'
    FROM valid WHERE delivered.verified_purchase IN ('Y', 'N') IS NOT TRUE
    UNION ALL
    SELECT 'vine', delivered.vine, 'false' FROM valid WHERE delivered.vine IN ('Y', 'N') IS NOT TRUE
    UNION ALL
    SELECT 'review_headline', NULL, '[No Title]' FROM valid WHERE coalesce(delivered.review_headline, '') = ''
    UNION ALL
    SELECT 'review_date', delivered.review_date, NULL FROM valid WHERE review_date IS NULL
)
GROUP BY ALL
