-- with: clean_states, training_rows
WITH scaler AS (
  SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
  FROM training_rows UNPIVOT (
    value FOR feature IN (baro_altitude, velocity, vertical_rate, heading, longitude, latitude))
  GROUP BY feature
), scaled AS (
  SELECT state_id, 'z_' || feature AS name, (if(NOT isnan(value), value, 0) - mean) / scale AS z
  FROM clean_states UNPIVOT INCLUDE NULLS (
    value FOR feature IN (baro_altitude, velocity, vertical_rate, heading, longitude, latitude))
  JOIN scaler USING (feature)
)
SELECT * FROM scaled PIVOT (first(z) FOR name IN (
  'z_baro_altitude', 'z_velocity', 'z_vertical_rate', 'z_heading', 'z_longitude', 'z_latitude'))
