-- The archive's clean records under the current model, with their ten-second batch.
-- with: clean_states, model_scores
SELECT *, is_anomaly OR rule_based_anomaly AS either_flag,
  floor(epoch(received_at) / 10)::BIGINT AS batch
FROM clean_states JOIN model_scores USING (state_id)
WHERE recency = 1
