WITH delivery AS {{curate_reviews}}
SELECT *, if(review_id IN (SELECT review_id FROM curated_reviews), 'replaced', 'inserted') AS merge_action
FROM delivery
UNION ALL
SELECT * EXCLUDE (etl_processed_at), 'kept'
FROM curated_reviews ANTI JOIN delivery USING (review_id)
