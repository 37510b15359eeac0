-- with: scored_states
SELECT state_id, model_id, mean_path, anomaly_score, is_anomaly FROM scored_states
