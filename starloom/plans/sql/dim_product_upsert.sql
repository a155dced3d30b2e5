WITH latest AS (SELECT * EXCLUDE (product_key) FROM {{build_dim_product}})
SELECT *, 'kept' AS merge_action FROM dim_product ANTI JOIN latest USING (product_id)
UNION ALL
SELECT product_key, latest.*,
       if(latest.product_parent IS DISTINCT FROM stored.product_parent
          OR latest.product_title IS DISTINCT FROM stored.product_title, 'updated', 'kept')
FROM dim_product AS stored JOIN latest ON stored.product_id = latest.product_id
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY product_id),
       *, 'inserted'
FROM latest ANTI JOIN dim_product USING (product_id)
