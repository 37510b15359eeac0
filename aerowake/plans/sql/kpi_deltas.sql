-- with: scored_states
WITH numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY batch) AS batch_no FROM scored_states
), visits AS (
  SELECT refresh_id, session_id, refreshed_at, count(batch) AS batches_seen
  FROM (SELECT DISTINCT * FROM dashboard_refreshes)
  LEFT JOIN (SELECT DISTINCT batch FROM numbered) ON (batch + 1) * 10 <= epoch(refreshed_at)
  GROUP BY ALL
), figures AS (
  SELECT refresh_id, session_id, refreshed_at,
    count(*) FILTER (batch_no > batches_seen - 5) AS active_flights,
    count(*) FILTER (is_anomaly) AS anomalies,
    coalesce(avg(baro_altitude) FILTER (batch_no > batches_seen - 5), 0) AS avg_altitude,
    coalesce(avg(velocity) FILTER (batch_no > batches_seen - 5 AND NOT isnan(velocity)), 0)
      AS avg_velocity
  FROM visits LEFT JOIN numbered ON batch_no <= batches_seen
  GROUP BY ALL
)
SELECT * EXCLUDE (refreshed_at),
  coalesce(active_flights - lag(active_flights) OVER visit, 0) AS flights_delta,
  coalesce(anomalies - lag(anomalies) OVER visit, 0) AS anomalies_delta,
  coalesce(avg_altitude - lag(avg_altitude) OVER visit, 0) AS altitude_delta,
  coalesce(avg_velocity - lag(avg_velocity) OVER visit, 0) AS velocity_delta
FROM figures
WINDOW visit AS (PARTITION BY session_id ORDER BY refreshed_at, refresh_id)
