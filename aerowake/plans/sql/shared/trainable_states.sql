-- Archived records of aircraft in flight that have all six features.
SELECT * FROM flight_states
WHERE NOT on_ground AND baro_altitude > 0 AND velocity >= 0
  AND NOT isnan(baro_altitude + velocity + vertical_rate + heading + longitude + latitude)
