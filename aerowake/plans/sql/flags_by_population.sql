-- with: scored_states
SELECT CASE WHEN on_ground THEN 'ground' WHEN on_ground IS NULL THEN 'unknown'
    WHEN coalesce(isnan(velocity + vertical_rate + heading), true) THEN 'imputed'
    WHEN baro_altitude <= 0 OR velocity < 0 THEN 'implausible'
    ELSE 'like_training' END AS population,
  count(*) AS records, count(*) FILTER (is_anomaly) AS model_flagged,
  avg(anomaly_score) AS avg_score
FROM scored_states GROUP BY population
