-- with: clean_states
WITH fixes AS (
  SELECT * FROM clean_states WHERE position_time IS NOT NULL AND on_globe
  QUALIFY state_id = max(state_id) OVER (PARTITION BY icao24, position_time)
), moves AS (
  SELECT b.state_id, a.state_id AS previous_state_id, b.icao24,
    b.position_time - a.position_time AS gap_seconds,
    2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
  FROM fixes AS b ASOF JOIN fixes AS a ON a.icao24 = b.icao24 AND b.position_time > a.position_time
)
SELECT *, distance_m / gap_seconds AS implied_speed FROM moves WHERE implied_speed > 400
