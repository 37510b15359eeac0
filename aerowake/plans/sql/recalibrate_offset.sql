-- with: training_rows, model_scores
SELECT model_id, count(*) AS samples, score_offset AS old_offset, new_offset,
  count(*) FILTER (raw_score < score_offset) AS flagged_before,
  count(*) FILTER (raw_score < new_offset) AS flagged_after
FROM (
  SELECT model_id, raw_score,
    quantile_cont(raw_score, 0.05) OVER (PARTITION BY model_id) AS new_offset
  FROM training_rows JOIN model_scores USING (state_id)
) JOIN stored_models USING (model_id)
GROUP BY ALL
