-- The stored models that have trees; recency 1 is the current one.
SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS recency
FROM stored_models WHERE model_id IN (SELECT model_id FROM stored_trees)
