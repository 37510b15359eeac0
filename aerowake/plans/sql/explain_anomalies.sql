-- with: scored_states, reached_leaves
SELECT state_id, anomaly_score,
  ['baro_altitude', 'velocity', 'vertical_rate', 'heading', 'longitude', 'latitude'][last_tested + 1]
    AS top_feature,
  count(*)::INTEGER AS isolating_trees
FROM scored_states JOIN reached_leaves USING (state_id, recency)
WHERE is_anomaly AND last_tested >= 0
GROUP BY state_id, anomaly_score, last_tested
QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY isolating_trees DESC, last_tested) = 1
