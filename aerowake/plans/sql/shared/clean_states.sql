-- The archive's clean records, with their rule flags and window.
SELECT * REPLACE (trim(callsign, ' ') AS callsign, trim(origin_country, ' ') AS origin_country),
  coalesce(vertical_rate < -15, false) AS rapid_descent,
  coalesce(baro_altitude < 500 AND NOT on_ground, false) AS low_altitude,
  coalesce(velocity > 400 AND NOT isnan(velocity), false) AS overspeed,
  rapid_descent OR low_altitude OR overspeed AS rule_based_anomaly,
  abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
  floor(position_time / 120)::BIGINT * 120 AS window_epoch
FROM flight_states
WHERE icao24 IS NOT NULL AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(baro_altitude))
  AND (baro_altitude > 0 OR velocity >= 0 OR isnan(velocity))
