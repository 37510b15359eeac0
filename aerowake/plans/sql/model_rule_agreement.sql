-- with: scored_states
SELECT origin_country, count(*) AS records,
  count(*) FILTER (is_anomaly AND rule_based_anomaly) AS both_flags,
  count(*) FILTER (is_anomaly AND NOT rule_based_anomaly) AS model_only,
  count(*) FILTER (NOT is_anomaly AND rule_based_anomaly) AS rule_only,
  count(*) FILTER (NOT either_flag) AS unflagged, avg(either_flag::INTEGER) AS flagged_share
FROM scored_states GROUP BY origin_country
