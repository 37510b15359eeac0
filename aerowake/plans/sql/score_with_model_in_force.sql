-- with: clean_states, complete_models, model_scores
SELECT state_id, model_id, anomaly_score, is_anomaly
FROM (
  SELECT state_id, arg_min(model_id, recency) AS model_id
  FROM clean_states LEFT JOIN complete_models ON saved_at <= received_at GROUP BY state_id
)
LEFT JOIN model_scores USING (state_id, model_id)
