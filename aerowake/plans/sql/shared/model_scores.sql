-- The score of every archived record and clean message under every complete model.
-- with: complete_models, reached_leaves
WITH depths AS (
  SELECT m, if(m <= 2, m - 1, 2 * (ln(m - 1) + 0.5772156649) - 2 * (m - 1) / m) AS c
  FROM (SELECT unnest(range(1, max(sample_size) + 1)) AS m FROM stored_models)
), paths AS (
  SELECT state_id, message_id, model_id, recency, avg((splits + c)::DECIMAL(18, 14)) AS mean_path
  FROM reached_leaves JOIN depths ON m = n_samples
  GROUP BY ALL
)
SELECT state_id, message_id, model_id, recency, mean_path, -pow(2, -mean_path / c) AS raw_score,
  raw_score - score_offset AS anomaly_score, anomaly_score < 0 AS is_anomaly
FROM paths JOIN stored_models USING (model_id) JOIN depths ON m = sample_size
