-- with: clean_states
WITH steps AS (
  SELECT *, row_number() OVER track AS step,
    position_time - lag(position_time) OVER track > 900 AS starts_leg
  FROM clean_states WHERE position_time IS NOT NULL
  WINDOW track AS (PARTITION BY icao24 ORDER BY position_time, state_id)
)
SELECT icao24, min(position_time) AS start_time, max(position_time) AS end_time,
  arg_max(callsign, step) FILTER (callsign <> '') AS callsign, count(*) AS records,
  max(baro_altitude) AS max_altitude, count(*) FILTER (rule_based_anomaly) AS rule_flagged
FROM (
  SELECT *, count(*) FILTER (starts_leg) OVER (PARTITION BY icao24 ORDER BY step) AS leg FROM steps
)
GROUP BY icao24, leg
