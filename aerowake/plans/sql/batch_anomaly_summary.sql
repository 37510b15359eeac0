-- with: scored_states
SELECT make_timestamp(batch * 10 * 1000000) AS batch_start, count(*) AS records,
  count(*) FILTER (is_anomaly) AS model_flagged,
  count(*) FILTER (rule_based_anomaly) AS rule_flagged, count(*) FILTER (either_flag) AS flagged
FROM scored_states GROUP BY batch HAVING flagged > 0
