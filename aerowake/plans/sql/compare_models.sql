-- with: clean_states, model_scores
SELECT older.model_id AS older_model_id, newer.model_id AS newer_model_id, count(*) AS records,
  count(*) FILTER (older.is_anomaly AND newer.is_anomaly) AS both_flag,
  count(*) FILTER (older.is_anomaly AND NOT newer.is_anomaly) AS older_only,
  count(*) FILTER (NOT older.is_anomaly AND newer.is_anomaly) AS newer_only,
  avg(abs(older.anomaly_score - newer.anomaly_score)) AS mean_score_gap
FROM clean_states JOIN model_scores AS older USING (state_id)
JOIN model_scores AS newer USING (state_id)
WHERE older.recency > newer.recency
GROUP BY ALL
