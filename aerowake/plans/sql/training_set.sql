-- with: training_rows
SELECT state_id, icao24, position_time,
  baro_altitude, velocity, vertical_rate, heading, longitude, latitude
FROM training_rows
