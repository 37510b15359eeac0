-- with: polls, state_vectors
WITH turns AS (
  SELECT run_id, snapshot_id,
    row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, snapshot_id)::INTEGER AS turn
  FROM polls QUALIFY turn <= 5
), so_far AS (
  SELECT stop.run_id, stop.turn AS calls_used, count(state_no) AS records,
    count(DISTINCT [icao24]) FILTER (state_no IS NOT NULL) AS aircraft,
    count(DISTINCT [icao24]) FILTER (NOT on_ground AND baro_altitude > 0 AND velocity >= 0
      AND NOT isnan(baro_altitude + velocity + vertical_rate + heading + longitude + latitude))
      AS samples
  FROM turns AS stop JOIN turns AS made ON made.run_id = stop.run_id AND made.turn <= stop.turn
  LEFT JOIN state_vectors ON state_vectors.snapshot_id = made.snapshot_id
  GROUP BY ALL
)
SELECT *, CASE WHEN records = 0 THEN 'no_data' WHEN samples < 50 THEN 'too_few' ELSE 'ready' END
  AS status
FROM so_far
WINDOW run AS (PARTITION BY run_id)
QUALIFY calls_used
  = coalesce(min(calls_used) FILTER (aircraft >= 800) OVER run, max(calls_used) OVER run)
