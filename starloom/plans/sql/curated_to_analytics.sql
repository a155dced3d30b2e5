SELECT table_name, product_category, year, verified_purchase, vine, product_id, product_title,
       avg_star_rating, avg_helpful_ratio, review_count
FROM (
    SELECT 'agg_rating_by_category_year' AS table_name, * FROM {{agg_rating_by_category_year}}
    UNION ALL BY NAME
    SELECT 'agg_helpfulness_by_category' AS table_name, * FROM {{agg_helpfulness_by_category}}
    UNION ALL BY NAME
    SELECT 'agg_verified_vs_unverified' AS table_name, * FROM {{agg_verified_vs_unverified}}
    UNION ALL BY NAME
    SELECT 'agg_vine_vs_non_vine' AS table_name, * FROM {{agg_vine_vs_non_vine}}
    UNION ALL BY NAME
    SELECT 'agg_top_products' AS table_name, * FROM {{agg_top_products}}
)
