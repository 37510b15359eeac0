-- with: trainable_states
WITH RECURSIVE passes AS (
  SELECT 0 AS pass, feature, value
  FROM trainable_states UNPIVOT (
    value FOR feature IN (baro_altitude, velocity, vertical_rate, heading, longitude, latitude))
  UNION ALL
  SELECT pass + 1, feature, value FROM passes WHERE pass < 10
  WINDOW peers AS (PARTITION BY feature)
  QUALIFY abs(value - avg(value) OVER peers) <= 4 * stddev_pop(value) OVER peers
    OR min(value) OVER peers = max(value) OVER peers
), figures AS (
  SELECT feature, pass, count(*) AS size, avg(value) AS mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scale
  FROM passes GROUP BY ALL
)
SELECT feature, (count(DISTINCT size) - 1)::INTEGER AS rounds, min(size) AS kept,
  max(size) - min(size) AS dropped, arg_max(mean, pass) AS feature_mean,
  arg_max(scale, pass) AS feature_scale
FROM figures GROUP BY feature
